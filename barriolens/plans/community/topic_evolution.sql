WITH topics AS (
    SELECT DISTINCT * EXCLUDE (keyword),
           lower(regexp_replace(keyword, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS topic
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM community_content)
    WHERE topic <> ''
)
SELECT published_at::DATE AS post_date, topic, count(*) AS mentions
FROM topics
WHERE DATE '2025-06-30' - published_at::DATE BETWEEN 1 AND 90
GROUP BY ALL
