WITH searches AS (
    SELECT * FROM saved_searches WHERE created_at <= TIMESTAMP '2025-06-30 08:00'
), exported AS (
    SELECT s.search_id, l.id AS property_id, l.source_name, coalesce(l.source_url, '') AS source_url,
           coalesce(l.title, '') AS title, coalesce(l.broker_name, '') AS display_name, l.price,
           if(lower(trim(coalesce(l.legal_status, ''), ' ')) IN ('', 'manual_review', 'pending', 'unknown'),
              'needs_review', 'reviewed') AS review_status
    FROM searches s, listings l
    WHERE (s.municipality IS NULL OR lower(s.municipality) = lower(l.municipality))
      AND (s.property_type IS NULL OR lower(s.property_type) = lower(l.property_type))
      AND (s.min_price IS NULL OR l.price >= s.min_price)
      AND (s.max_price IS NULL OR l.price <= s.max_price)
      AND len([word FOR word IN coalesce(s.keywords, [])
               IF NOT contains(lower(concat(l.title, ' ', l.description)), lower(word))]) = 0
)
SELECT search_id, property_id, user_id, count(property_id) OVER (PARTITION BY search_id) AS row_count,
       source_name, source_url, title, display_name, price, review_status
FROM searches LEFT JOIN exported USING (search_id)
