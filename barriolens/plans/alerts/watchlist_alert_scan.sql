WITH typed AS (
    SELECT unnest(keywords) AS keyword FROM saved_searches
    UNION SELECT keyword FROM monitoring_alerts
    UNION SELECT unnest(flatten([housing_program_references, financing_references, relevant_entities]))
    FROM community_content
), watched AS (
    SELECT DISTINCT regexp_replace(keyword, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS keyword FROM typed
)
SELECT k.keyword, l.id AS property_id, l.source_name, 'new' AS status
FROM listings l
JOIN watched k ON k.keyword <> '' AND lower(concat(title, ' ', description)) LIKE '%' || lower(k.keyword) || '%'
ANTI JOIN monitoring_alerts a ON a.keyword = k.keyword AND a.property_id = l.id
