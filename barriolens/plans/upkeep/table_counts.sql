SELECT 'listings' AS table_name, count(*) AS row_count FROM listings
UNION ALL SELECT 'source_registry', count(*) FROM source_registry
UNION ALL SELECT 'community_content', count(*) FROM community_content
