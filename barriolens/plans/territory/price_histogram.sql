WITH priced AS (
    SELECT state, municipality, colonia, price, count(*) OVER area AS area_listings,
           min(price) OVER area AS min_price, max(price) OVER area AS max_price,
           median(price::DOUBLE) OVER area AS median_price
    FROM listings
    WHERE price > 0 AND regexp_matches(state, '[^\s\v\pZ\x85]')
      AND regexp_matches(municipality, '[^\s\v\pZ\x85]') AND regexp_matches(colonia, '[^\s\v\pZ\x85]')
    WINDOW area AS (PARTITION BY state, municipality, colonia)
), binned AS (
    SELECT *, (max_price - min_price)::DECIMAL(38, 2) AS width,
           ((price - min_price)::DECIMAL(38, 2) * 1000)::HUGEINT // greatest((width * 100)::HUGEINT, 1) AS place,
           unnest(range(1, 11))::INT AS bin_no
    FROM priced
)
SELECT state, municipality, colonia, bin_no, min_price + width * (bin_no - 1) / 10 AS bin_low,
       min_price + width * bin_no / 10 AS bin_high, count(*) FILTER (bin_no = least(place + 1, 10)) AS listings,
       area_listings, min_price, max_price, median_price, area_listings < 5 AS low_sample
FROM binned
GROUP BY ALL
