WITH homes AS (
    FROM listings
    WHERE price > 0 AND square_meters > 0 AND regexp_matches(state, '[^\s\v\pZ\x85]')
      AND regexp_matches(municipality, '[^\s\v\pZ\x85]') AND regexp_matches(colonia, '[^\s\v\pZ\x85]')
      AND regexp_matches(property_type, '[^\s\v\pZ\x85]')
)
SELECT h.id, h.price / h.square_meters AS price_m2, count(o.id) AS comparables,
       sum(o.price) / sum(o.square_meters) AS comparable_price_m2,
       h.price / h.square_meters / comparable_price_m2 AS price_ratio, comparables < 5 AS low_sample
FROM homes h
LEFT JOIN homes o
  ON o.state = h.state AND o.municipality = h.municipality AND o.colonia = h.colonia
 AND o.property_type = h.property_type AND o.id <> h.id
 AND o.square_meters BETWEEN 0.8 * h.square_meters AND 1.2 * h.square_meters
GROUP BY h.id, h.price, h.square_meters
