SELECT published_at::DATE AS post_date, count(*) AS posts,
       count(*) FILTER (lower(sentiment) = 'positive') / posts * 100 AS positive,
       count(*) FILTER (lower(coalesce(sentiment, '')) NOT IN ('positive', 'negative')) / posts * 100 AS neutral,
       count(*) FILTER (lower(sentiment) = 'negative') / posts * 100 AS negative,
       100::DOUBLE AS total
FROM community_content
WHERE DATE '2025-06-30' - published_at::DATE BETWEEN 1 AND 30
GROUP BY 1
