WITH series(municipality, metric, metric_date, metric_value) AS (
    SELECT municipality, 'post_volume', published_at::DATE, count(*)::DOUBLE FROM community_content GROUP BY 1, 3
    UNION ALL
    SELECT municipality, 'negative_share', published_at::DATE,
           100 * count(*) FILTER (lower(sentiment) = 'negative') / count(*)
    FROM community_content GROUP BY 1, 3
    UNION ALL
    SELECT municipality, 'median_price', created_at::DATE, median(price::DOUBLE)
    FROM listings WHERE price > 0 GROUP BY 1, 3
)
SELECT v.*, count(*)::INT AS baseline_days, avg(b.metric_value) AS baseline_mean,
       stddev_samp(b.metric_value) AS baseline_stddev,
       (v.metric_value - baseline_mean) / baseline_stddev AS z_score
FROM series v
JOIN series b
  ON b.municipality = v.municipality AND b.metric = v.metric AND v.metric_date - b.metric_date BETWEEN 1 AND 28
WHERE regexp_matches(v.municipality, '[^\s\v\pZ\x85]')
GROUP BY 1, 2, 3, 4
HAVING baseline_days >= 7 AND count(DISTINCT b.metric_value) > 1 AND abs(z_score) > 3 + 1e-9
