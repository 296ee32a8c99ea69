WITH weekly AS (
    SELECT state, municipality, property_type, week_start,
           count(*) FILTER (created_at < week_start + 7 AND last_seen_at >= week_start) AS active_listings
    FROM (SELECT *, DATE '2025-03-31' + 7 * unnest(range(13))::INT AS week_start FROM listings)
    WHERE created_at <= last_seen_at
    GROUP BY ALL
)
SELECT *, (active_listings / nullif(lag(active_listings) OVER (segment ORDER BY week_start), 0) - 1) * 100
              AS change_percent
FROM weekly
WINDOW segment AS (PARTITION BY state, municipality, property_type)
QUALIFY sum(active_listings) OVER segment > 0
