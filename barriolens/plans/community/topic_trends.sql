WITH topics AS (
    SELECT DISTINCT * EXCLUDE (keyword),
           lower(regexp_replace(keyword, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS topic
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM community_content)
    WHERE topic <> ''
)
SELECT topic, count(*) FILTER (age <= 90) AS mentions, count(*) FILTER (age > 90) AS previous_mentions,
       (mentions - previous_mentions) / nullif(previous_mentions, 0) * 100 AS growth_percent,
       CASE WHEN previous_mentions = 0 THEN 'new' WHEN mentions > previous_mentions * 1.05 THEN 'up'
            WHEN mentions < previous_mentions * 0.95 THEN 'down' ELSE 'stable' END AS direction
FROM (SELECT topic, DATE '2025-06-30' - published_at::DATE AS age FROM topics)
WHERE age BETWEEN 1 AND 180
GROUP BY topic
