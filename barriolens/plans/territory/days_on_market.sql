SELECT state, municipality, property_type, count(*) AS listings, min(days) AS min_days,
       quantile_cont(days, 0.25) AS q1_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.75) AS q3_days, max(days) AS max_days, avg(days) AS avg_days
FROM (SELECT *, (last_seen_at::DATE - created_at::DATE)::INT AS days FROM listings)
WHERE days >= 0
GROUP BY ALL
