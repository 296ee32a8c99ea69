WITH topics AS (
    SELECT DISTINCT * EXCLUDE (keyword),
           lower(regexp_replace(keyword, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS topic
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM community_content)
    WHERE topic <> ''
), weekly AS (
    SELECT municipality, topic, date_trunc('week', published_at)::DATE AS week_start,
           count(*) FILTER (lower(sentiment) = 'positive') AS positive_posts,
           count(*) FILTER (lower(coalesce(sentiment, '')) NOT IN ('positive', 'negative')) AS neutral_posts,
           count(*) FILTER (lower(sentiment) = 'negative') AS negative_posts
    FROM topics
    WHERE regexp_matches(municipality, '[^\s\v\pZ\x85]')
    GROUP BY ALL
)
SELECT w.*, coalesce(p.negative_posts, 0) AS previous_negative,
       previous_negative > 0 AND w.negative_posts >= 1.4 * previous_negative AS sentiment_alert
FROM weekly w
LEFT JOIN weekly p ON p.municipality = w.municipality AND p.topic = w.topic AND p.week_start = w.week_start - 7
WHERE w.week_start BETWEEN DATE '2025-03-31' AND DATE '2025-06-23'
