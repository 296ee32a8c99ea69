WITH expired AS (SELECT id FROM listings WHERE last_seen_at < TIMESTAMP '2025-01-01'),
withdrawn AS (SELECT source_key FROM source_registry WHERE status = 'restricted')
SELECT 'listings' AS table_name, id::VARCHAR AS row_key, 'deleted' AS effect FROM expired
UNION ALL
SELECT 'source_registry', source_key, 'deleted' FROM withdrawn
UNION ALL
SELECT 'property_followups', id::VARCHAR, 'deleted' FROM property_followups WHERE property_id IN (FROM expired)
UNION ALL
SELECT 'monitoring_alerts', id::VARCHAR, 'detached' FROM monitoring_alerts WHERE property_id IN (FROM expired)
UNION ALL
SELECT 'community_content', id::VARCHAR, 'detached' FROM community_content WHERE source_key IN (FROM withdrawn)
