SELECT published_at::DATE AS post_date, source_name, count(*) AS posts,
       count(*) FILTER (lower(sentiment) = 'positive') AS positive_posts,
       count(*) FILTER (lower(coalesce(sentiment, '')) NOT IN ('positive', 'negative')) AS neutral_posts,
       count(*) FILTER (lower(sentiment) = 'negative') AS negative_posts,
       (positive_posts - negative_posts) / posts * 100 AS net_sentiment
FROM community_content
GROUP BY 1, 2
