WITH topics AS (
    SELECT DISTINCT id, source_url, published_at,
           lower(regexp_replace(keyword, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS topic,
           CASE lower(sentiment) WHEN 'positive' THEN 100 WHEN 'negative' THEN -100 ELSE 0 END AS score
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM community_content)
), selected AS (
    SELECT *, published_at::DATE - DATE '2025-06-30' AS day
    FROM topics, (VALUES (7), (30), (90)) periods(period_days)
    WHERE topic <> '' AND day BETWEEN -period_days AND -1
), figures AS (
    SELECT period_days, topic, count(*) AS mentions, avg(score) AS net_sentiment,
           if(min(day) < max(day), 7 * regr_slope(score, day), NULL) AS sentiment_velocity
    FROM selected GROUP BY ALL
), daily AS (
    SELECT period_days, topic, day, count(id) AS posts
    FROM (SELECT period_days, topic, unnest(range(-period_days, 0)) AS day FROM figures)
    LEFT JOIN selected USING (period_days, topic, day)
    GROUP BY ALL
), paces AS (
    SELECT period_days, topic, 7 * regr_slope(posts, day) AS mention_velocity FROM daily GROUP BY ALL
)
SELECT period_days, topic, id,
       row_number() OVER (PARTITION BY period_days, topic ORDER BY published_at DESC, id) AS row_no,
       source_url, mentions, net_sentiment, sentiment_velocity, mention_velocity
FROM selected JOIN figures USING (period_days, topic) JOIN paces USING (period_days, topic)
