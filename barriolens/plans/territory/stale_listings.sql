WITH timed AS (
    SELECT id, state, municipality, colonia, (last_seen_at::DATE - created_at::DATE)::INT AS days
    FROM listings
    WHERE days >= 0 AND regexp_matches(state, '[^\s\v\pZ\x85]')
      AND regexp_matches(municipality, '[^\s\v\pZ\x85]') AND regexp_matches(colonia, '[^\s\v\pZ\x85]')
), measured AS (
    SELECT *, median(days) OVER area AS median_days, stddev_samp(days) OVER area AS stddev_days,
           count(*) OVER area AS n, sum(days) OVER area AS total, sum(days::BIGINT * days) OVER area AS squares
    FROM timed
    WINDOW area AS (PARTITION BY state, municipality, colonia)
)
SELECT id, state, municipality, colonia, days AS days_on_market, median_days, stddev_days
FROM measured
WHERE days > median_days AND (days - median_days) ** 2 * n * (n - 1) > 4 * (n * squares - total * total)
