SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS row_no
FROM (
    SELECT 'state' AS facet, state AS facet_value FROM listings
    UNION SELECT 'property_type', property_type FROM listings
    UNION SELECT 'source_name', source_name FROM listings
)
WHERE facet_value IS NOT NULL
