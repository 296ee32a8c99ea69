WITH states AS (
    SELECT *, DATE '2025-06-30' - seen_at::DATE AS age
    FROM listing_sightings
    WHERE age BETWEEN 1 AND 60
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_name, listing_id, age <= 30 ORDER BY seen_at DESC, sighting_id DESC
    )
), compared AS (
    SELECT source_name, listing_id, o.price AS old_price, n.price AS new_price,
           CASE WHEN o.age IS NULL THEN 'new' WHEN n.age IS NULL THEN 'withdrawn' END AS one_sided,
           concat_ws(',', if(o.description IS DISTINCT FROM n.description, 'description', NULL),
                          if(o.listing_status IS DISTINCT FROM n.listing_status, 'listing_status', NULL),
                          if(o.price IS DISTINCT FROM n.price, 'price', NULL),
                          if(o.title IS DISTINCT FROM n.title, 'title', NULL)) AS differing
    FROM (FROM states WHERE age > 30) o FULL JOIN (FROM states WHERE age <= 30) n USING (source_name, listing_id)
)
SELECT source_name, listing_id, coalesce(one_sided, if(differing = '', 'unchanged', 'changed')) AS change_type,
       if(one_sided IS NULL, differing, '') AS changed_fields, old_price, new_price
FROM compared
