WITH RECURSIVE urgent AS (
    SELECT DISTINCT sighting_id, source_name, listing_id, arrived_at AS alerted_at,
           [phrase FOR phrase IN ['liquidación', 'remate', 'venta urgente']
            IF contains(lower(concat(title, ' ', description)), phrase)] AS keywords_matched
    FROM listing_sightings
    WHERE len(keywords_matched) > 0
), fired AS (
    FROM urgent
    QUALIFY row_number() OVER (PARTITION BY source_name, listing_id ORDER BY alerted_at, sighting_id) = 1
    UNION ALL
    SELECT u.*
    FROM fired f JOIN urgent u USING (source_name, listing_id)
    WHERE u.alerted_at >= f.alerted_at + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (PARTITION BY f.sighting_id ORDER BY u.alerted_at, u.sighting_id) = 1
)
SELECT *, 'URGENCY_KEYWORD' AS rule_type, 'HIGH' AS severity FROM fired
