WITH presets(price_filter, low, high) AS (VALUES
    ('all', NULL, NULL), ('<2M', 0, 2e6), ('2M-5M', 2e6, 5e6), ('5M-10M', 5e6, 1e7), ('10M-20M', 1e7, 2e7),
    ('20M+', 2e7, 1e20), ('max 5M', -1e20, 5000000.005)
), chosen AS (
    FROM listings
    WHERE lower(state) = 'sierra añil' AND lower(property_type) = 'house' AND lower(source_name) = 'techoria'
)
SELECT price_filter, count(id) AS total_count,
       count(id) FILTER (lower(trim(coalesce(legal_status, ''), ' ')) IN ('', 'manual_review', 'pending', 'unknown'))
           AS legal_review_count,
       median(price::DOUBLE) AS median_price,
       greatest((total_count + 49) // 50, 1) AS page_count
FROM presets LEFT JOIN chosen ON low IS NULL OR (price >= low AND price < high)
GROUP BY price_filter
