WITH chosen AS (
    SELECT *, avg(price) OVER () AS m
    FROM listings
    WHERE lower(state) = 'sierra añil' AND price >= 2000000 AND price < 5000000
), scored AS (
    SELECT id, price,
           60 + 35 * greatest(0, 1 - abs(price - m) / m)
           + CASE replace(lower(source_name), ' ', '_')
                  WHEN 'catastro_zumareno' THEN 22 WHEN 'tianguis_predial' THEN 18 WHEN 'moradiza.example' THEN 18
                  WHEN 'eumbral.example' THEN 15 WHEN 'aldaba_nueva' THEN 12 WHEN 'lotes_y_llavines' THEN 8
                  WHEN 'nidario_norte' THEN 6 WHEN 'avisos_dintel' THEN 5 ELSE 10 END
           + if(lower(listing_status) IN ('nuevo', 'new', 'active', 'available', 'disponible'), 15, 5)
           + if(lower(legal_status) IN ('libre', 'clear', 'sin gravamen', 'sin carga'), 10, 0) AS points,
           least(99, greatest(15, round(points * 99 / 142))) AS score
    FROM chosen
), labelled AS (
    SELECT 'source_name' AS widget, source_name AS label, price FROM chosen
    UNION ALL SELECT 'property_type', property_type, price FROM chosen
)
SELECT 'summary' AS widget, 1 AS row_no, 'total' AS label, count(*) AS listings, median(price::DOUBLE) AS figure
FROM chosen
UNION ALL
SELECT 'summary', 2, 'legal_review', count(*), NULL
FROM chosen
WHERE lower(trim(coalesce(legal_status, ''), ' ')) IN ('', 'manual_review', 'pending', 'unknown')
UNION ALL
SELECT widget, row_number() OVER (PARTITION BY widget ORDER BY count(*) DESC, label NULLS LAST),
       label, count(*), avg(price)
FROM labelled
GROUP BY widget, label
UNION ALL
SELECT 'priority', row_number() OVER (ORDER BY score DESC, price, id) AS place, id::VARCHAR, 1, score
FROM scored
QUALIFY place <= 5
UNION ALL
SELECT 'pages', row_number() OVER (ORDER BY price DESC, id), id::VARCHAR, 1, price::DOUBLE
FROM chosen
