WITH events AS (
    SELECT state, municipality, DATE '2025-03-31' + 7 * unnest(range(13))::INT AS week_start,
           date_trunc('week', created_at) AS created, date_trunc('week', last_seen_at) AS last_seen,
           lower(regexp_replace(coalesce(listing_status, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS status
    FROM listings
), weekly AS (
    SELECT state, municipality, week_start, count(*) FILTER (created = week_start) AS new_listings,
           count(*) FILTER (created = week_start AND status NOT IN ('nuevo', 'new')) AS resale_listings,
           count(*) FILTER (last_seen = week_start AND status IN ('sold', 'vendido')) AS sold_listings,
           sold_listings / nullif(new_listings, 0) AS absorption_rate
    FROM events
    GROUP BY 1, 2, 3
)
SELECT *, (absorption_rate < 0.3 AND lag(absorption_rate) OVER (market ORDER BY week_start) < 0.3) IS TRUE
              AS cooling
FROM weekly
WINDOW market AS (PARTITION BY state, municipality)
QUALIFY sum(new_listings + sold_listings) OVER market > 0
