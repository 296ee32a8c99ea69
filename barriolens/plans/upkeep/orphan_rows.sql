SELECT 'property_followups' AS child_table, id AS child_id, property_id::VARCHAR AS missing_key
FROM property_followups WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT id FROM listings)
UNION ALL
SELECT 'monitoring_alerts', id, property_id::VARCHAR
FROM monitoring_alerts WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT id FROM listings)
UNION ALL
SELECT 'community_content', id, source_key
FROM community_content
WHERE source_key IS NOT NULL AND source_key NOT IN (SELECT source_key FROM source_registry)
