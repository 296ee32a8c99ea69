WITH totals AS (
    SELECT count(*) AS questions, count(DISTINCT source_name) AS sources,
           count(DISTINCT nullif(municipality, '')) AS topics,
           count(*) FILTER (lower(sentiment) = 'positive') AS liked,
           count(*) FILTER (lower(sentiment) = 'negative') AS disliked, greatest(count(*), 1) AS n
    FROM community_content
)
SELECT DATE '2025-06-30' AS report_date, questions, sources, topics, liked / n * 100 AS positive,
       (questions - liked - disliked) / n * 100 AS neutral, disliked / n * 100 AS negative,
       round_even((liked - disliked) * 1000 / n, 0) / 10 AS net_sentiment,
       if(net_sentiment > 0, 'positive', 'neutral') AS sentiment_label
FROM totals
