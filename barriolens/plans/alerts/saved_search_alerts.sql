SELECT s.user_id, l.id AS property_id, min(s.search_id) AS search_id, count(*) AS matching_searches,
       l.price, l.square_meters, l.source_url, 'NEW_LISTING' AS rule_type, 'LOW' AS severity
FROM listings l JOIN saved_searches s ON l.created_at >= s.created_at
WHERE (s.municipality IS NULL OR lower(s.municipality) = lower(l.municipality))
  AND (s.property_type IS NULL OR lower(s.property_type) = lower(l.property_type))
  AND (s.min_price IS NULL OR l.price >= s.min_price)
  AND (s.max_price IS NULL OR l.price <= s.max_price)
  AND len([word FOR word IN coalesce(s.keywords, [])
           IF NOT contains(lower(concat(title, ' ', description)), lower(word))]) = 0
GROUP BY ALL
