WITH topics AS (
    SELECT DISTINCT * EXCLUDE (keyword),
           lower(regexp_replace(keyword, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS topic
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM community_content)
    WHERE topic <> ''
)
SELECT published_at::DATE AS post_date,
       nullif(count(*) FILTER (topic = 'crédito'), 0) AS credito,
       nullif(count(*) FILTER (topic = 'precio'), 0) AS precio,
       nullif(count(*) FILTER (topic = 'seguridad'), 0) AS seguridad,
       nullif(count(*) FILTER (topic = 'teleférico'), 0) AS teleferico
FROM topics
WHERE DATE '2025-06-30' - published_at::DATE BETWEEN 1 AND 90
  AND topic IN ('crédito', 'precio', 'seguridad', 'teleférico')
GROUP BY 1
