WITH counted AS (
    SELECT *, (price * 100)::HUGEINT AS cents FROM listings
    QUALIFY row_number() OVER (PARTITION BY source_name, listing_id ORDER BY id DESC) = 1
)
SELECT state, municipality, count(*) AS total_listings,
       count(*) FILTER (lower(trim(coalesce(legal_status, ''), ' ')) IN ('', 'manual_review', 'pending', 'unknown'))
           AS legal_review_count,
       (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))))::BIGINT * 0.01 AS avg_price,
       min(price) AS min_price, median(price::DOUBLE) AS median_price, max(price) AS max_price,
       TIMESTAMP '2025-06-30' AS refreshed_at, false AS is_stale
FROM counted
GROUP BY state, municipality
