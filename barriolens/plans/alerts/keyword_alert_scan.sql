SELECT k.keyword, l.id AS property_id, l.source_name, 'new' AS status
FROM listings l
JOIN (VALUES ('Venta urgente'), ('Reducción de precio'), ('liquidaci_n'), ('patio%cita')) k(keyword)
  ON lower(concat(title, ' ', description)) LIKE '%' || lower(k.keyword) || '%'
ANTI JOIN monitoring_alerts a ON a.keyword = k.keyword AND a.property_id = l.id
