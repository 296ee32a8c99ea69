WITH taken AS (
    FROM (SELECT DISTINCT * FROM listing_sightings WHERE price > 0)
    QUALIFY seen_at = max(seen_at) OVER (PARTITION BY source_name, listing_id ORDER BY arrived_at, sighting_id)
), steps AS (
    SELECT *, lag(price) OVER (PARTITION BY source_name, listing_id ORDER BY arrived_at, sighting_id) AS old_price
    FROM taken
)
SELECT user_id, source_name, listing_id, arrived_at::DATE AS alert_date, sighting_id, search_id, old_price,
       price AS new_price, 'PRICE_DROP' AS rule_type, 'MEDIUM' AS severity
FROM steps l JOIN saved_searches s ON s.created_at <= l.arrived_at
WHERE price::DECIMAL(38, 2) * 100 <= old_price::DECIMAL(38, 2) * (100 - coalesce(price_drop_percent, 10))
  AND (s.municipality IS NULL OR lower(s.municipality) = lower(l.municipality))
  AND (s.property_type IS NULL OR lower(s.property_type) = lower(l.property_type))
  AND (s.min_price IS NULL OR l.price >= s.min_price)
  AND (s.max_price IS NULL OR l.price <= s.max_price)
  AND len([word FOR word IN coalesce(s.keywords, [])
           IF NOT contains(lower(concat(title, ' ', description)), lower(word))]) = 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, source_name, listing_id, alert_date ORDER BY arrived_at, sighting_id, search_id
)
