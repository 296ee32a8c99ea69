SELECT DISTINCT k.keyword, l.id AS property_id, source_name, 'new' AS status
FROM listing_sightings
JOIN (SELECT id, source_name, listing_id FROM listings) l USING (source_name, listing_id)
JOIN (VALUES ('Venta urgente'), ('Reducción de precio')) k(keyword)
  ON contains(lower(concat(title, ' ', description)), lower(k.keyword))
WHERE NOT EXISTS (FROM monitoring_alerts a WHERE a.keyword = k.keyword AND a.property_id = l.id)
