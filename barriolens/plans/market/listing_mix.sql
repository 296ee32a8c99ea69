SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, group_value NULLS LAST) AS row_no,
       group_value, count(*) AS listings, avg(price) AS avg_price
FROM (
    SELECT 'source_name' AS dimension, source_name AS group_value, price FROM listings
    UNION ALL SELECT 'property_type', property_type, price FROM listings
)
GROUP BY dimension, group_value
