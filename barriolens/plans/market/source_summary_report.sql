SELECT row_number() OVER (ORDER BY count(*) DESC, source_name) AS row_no, source_name,
       count(*) AS total_listings,
       CAST((((sum(price) * 200)::HUGEINT + sign(sum(price)) * count(price)) // (2 * count(price)))::BIGINT
            * 0.01 AS DECIMAL(18, 2)) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM listings
GROUP BY source_name
