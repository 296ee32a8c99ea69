SELECT * EXCLUDE (created_at, updated_at, last_seen_at),
       CASE WHEN price < 2e6 THEN '<2M' WHEN price < 5e6 THEN '2M-5M' WHEN price < 1e7 THEN '5M-10M'
            WHEN price < 2e7 THEN '10M-20M' ELSE '20M+' END AS price_band
FROM listings
WHERE lower(property_type) = 'apartment'
ORDER BY price DESC NULLS LAST, id
LIMIT 50
