WITH choices AS (
    SELECT nullif(lower(state), '') AS state, nullif(lower(property_type), '') AS property_type,
           nullif(lower(source_name), '') AS source_name, price, legal_status,
           CASE WHEN price >= 2e7 THEN '20M+' WHEN price >= 1e7 THEN '10M-20M' WHEN price >= 5e6 THEN '5M-10M'
                WHEN price >= 2e6 THEN '2M-5M' WHEN price >= 0 THEN '<2M' END AS price_band
    FROM listings
)
SELECT state, property_type, source_name, price_band, count(*) AS total_count,
       count(*) FILTER (lower(trim(coalesce(legal_status, ''), ' ')) IN ('', 'manual_review', 'pending', 'unknown'))
           AS legal_review_count,
       median(price::DOUBLE) AS median_price
FROM choices
GROUP BY CUBE (state, property_type, source_name, price_band)
HAVING count(*) > 0
   AND (grouping(state) = 1 OR state IS NOT NULL)
   AND (grouping(property_type) = 1 OR property_type IS NOT NULL)
   AND (grouping(source_name) = 1 OR source_name IS NOT NULL)
   AND (grouping(price_band) = 1 OR price_band IS NOT NULL)
