WITH banded AS (
    SELECT *, CASE WHEN price < 2e6 THEN '<2M' WHEN price < 5e6 THEN '2M-5M' WHEN price < 1e7 THEN '5M-10M'
                   WHEN price < 2e7 THEN '10M-20M' ELSE '20M+' END AS price_band
    FROM listings
), grouped AS (
    SELECT CASE 0 WHEN grouping(municipality) THEN 'city' WHEN grouping(property_type) THEN 'property_type'
                  ELSE 'state_and_price_band' END AS report,
           state, municipality, property_type, price_band,
           count(*) AS total_listings,
           CAST((((sum(price) * 200)::HUGEINT + sign(sum(price)) * count(price)) // (2 * count(price)))::BIGINT
                * 0.01 AS DECIMAL(18, 2)) AS avg_price,
           min(price) AS min_price, max(price) AS max_price
    FROM banded
    GROUP BY GROUPING SETS ((state, municipality), (property_type), (state, price_band))
)
SELECT report,
       row_number() OVER (
           PARTITION BY report
           ORDER BY if(report = 'state_and_price_band', 0, total_listings) DESC,
                    state NULLS LAST, municipality NULLS LAST, property_type NULLS LAST, price_band
       ) AS row_no,
       * EXCLUDE (report)
FROM grouped
