WITH labelled AS (
    SELECT DISTINCT source_name, listing_id, seen_at, sighting_id,
           lower(regexp_replace(coalesce(listing_status, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS status
    FROM listing_sightings
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY source_name, listing_id ORDER BY seen_at, sighting_id) AS place,
           row_number() OVER (PARTITION BY source_name, listing_id, status ORDER BY seen_at, sighting_id) AS nth
    FROM labelled
)
SELECT source_name, listing_id, row_number() OVER runs AS period_no, status, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER runs AS valid_to, count(*) AS sightings
FROM placed
GROUP BY source_name, listing_id, status, place - nth
WINDOW runs AS (PARTITION BY source_name, listing_id ORDER BY min(place))
