SELECT state, municipality, colonia, count(*) AS listings, median(price / square_meters) AS median_price_m2,
       median(price / square_meters) FILTER (created_at < TIMESTAMP '2025-06-23') AS previous_price_m2,
       median_price_m2 / previous_price_m2 AS trend_ratio
FROM listings
WHERE price > 0 AND square_meters > 0 AND regexp_matches(state, '[^\s\v\pZ\x85]')
      AND regexp_matches(municipality, '[^\s\v\pZ\x85]') AND regexp_matches(colonia, '[^\s\v\pZ\x85]')
GROUP BY 1, 2, 3
