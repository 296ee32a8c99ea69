WITH RECURSIVE marked AS (
    SELECT id, source_url,
           [trim(regexp_replace(lower(coalesce(part, '')), '[\s\v\pZ\x85]+', ' ', 'g'))
            FOR part IN [state, municipality, colonia, address, property_type]] AS home
    FROM listings
), links AS (
    SELECT a.id, b.id AS other FROM marked a JOIN marked b USING (home) WHERE NOT list_contains(home, '')
    UNION
    SELECT a.id, b.id FROM marked a JOIN marked b USING (source_url)
    WHERE regexp_matches(source_url, '[^\s\v\pZ\x85]')
), reach AS (
    SELECT id, id AS other FROM listings
    UNION
    SELECT r.id, l.other FROM reach r JOIN links l ON l.id = r.other
)
SELECT id, group_id, count(*) OVER members AS group_size,
       count(DISTINCT source_name) OVER members AS group_sources, id <> group_id AS is_duplicate
FROM listings JOIN (SELECT id, min(other) AS group_id FROM reach GROUP BY id) USING (id)
WINDOW members AS (PARTITION BY group_id)
