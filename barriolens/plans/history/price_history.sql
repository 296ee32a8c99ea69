WITH steps AS (
    SELECT source_name, listing_id, sighting_id, seen_at AS changed_at, price AS new_price,
           lag(price) OVER (PARTITION BY source_name, listing_id ORDER BY seen_at, sighting_id) AS old_price
    FROM (SELECT DISTINCT * FROM listing_sightings WHERE price > 0)
)
SELECT source_name, listing_id,
       row_number() OVER (PARTITION BY source_name, listing_id ORDER BY changed_at, sighting_id) AS change_no,
       sighting_id, changed_at, old_price, new_price, (new_price - old_price) / old_price * 100 AS change_percent
FROM steps
WHERE new_price <> old_price
