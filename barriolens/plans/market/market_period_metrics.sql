WITH periods AS (
    SELECT *, date_trunc(grain, created_at)::DATE AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM listings WHERE created_at IS NOT NULL)
)
SELECT grain, period_start,
       CASE 0 WHEN grouping(source_name) THEN 'source' WHEN grouping(colonia) THEN 'colonia'
              WHEN grouping(municipality) THEN 'municipality' WHEN grouping(state) THEN 'state'
              ELSE 'all' END AS breakdown,
       state, municipality, colonia, source_name,
       count(*) AS total_listings,
       CAST((((sum(price) * 200)::HUGEINT + sign(sum(price)) * count(price)) // (2 * count(price)))::BIGINT
            * 0.01 AS DECIMAL(18, 2)) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM periods
GROUP BY grain, period_start, GROUPING SETS (ROLLUP (state, municipality, colonia), (source_name))
