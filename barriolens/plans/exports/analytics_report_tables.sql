WITH totals AS (
    SELECT count(*) AS posts, count(DISTINCT source_name) AS sources,
           count(DISTINCT nullif(municipality, '')) AS topics,
           coalesce(sum(CASE lower(sentiment) WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END), 0) AS balance,
           round_even(balance * 1000 / greatest(posts, 1), 0) / 10 AS net
    FROM community_content
)
SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS row_no,
       unnest(['Export date', 'Date range', 'Applied filters', 'Questions', 'Sources', 'Topics', 'Sentiment'])
           AS metric,
       unnest([
           '2025-06-30T00:00:00',
           'Últimos 90 días',
           '{"date_range": "Últimos 90 días", "location": "Villa Zúmara", "sentiment": "Neutral"}',
           posts::VARCHAR,
           sources::VARCHAR,
           topics::VARCHAR,
           printf('%s%.1f%% %s', if(balance < 0, '-', '+'), abs(net), if(net > 0, 'positive', 'neutral'))
       ]) AS metric_value
FROM totals
