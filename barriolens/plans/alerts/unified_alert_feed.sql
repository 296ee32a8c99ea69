WITH streamed AS (
    SELECT DISTINCT k.keyword, l.id AS property_id, source_name
    FROM listing_sightings
    JOIN (SELECT id, source_name, listing_id FROM listings) l USING (source_name, listing_id)
    JOIN (VALUES ('Venta urgente'), ('Reducción de precio')) k(keyword)
      ON contains(lower(concat(title, ' ', description)), lower(k.keyword))
), scanned AS (
    SELECT k.keyword, l.id AS property_id, l.source_name
    FROM listings l
    JOIN (VALUES ('Venta urgente'), ('Reducción de precio'), ('liquidaci_n'), ('patio%cita')) k(keyword)
      ON lower(concat(title, ' ', description)) LIKE '%' || lower(k.keyword) || '%'
    EXCEPT FROM streamed
), raised AS (
    SELECT *, 'stream' AS origin, TIMESTAMP '2025-06-30 00:00' AS created_at FROM streamed
    UNION ALL SELECT *, 'scan', TIMESTAMP '2025-06-30 01:00' FROM scanned
), alerts AS (
    SELECT 'stored' AS origin, id AS stored_id, * EXCLUDE (id) FROM monitoring_alerts
    UNION ALL BY NAME
    SELECT *, 'new' AS status FROM raised ANTI JOIN monitoring_alerts USING (keyword, property_id)
)
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, stored_id NULLS LAST, keyword, property_id) AS row_no, *
FROM alerts
