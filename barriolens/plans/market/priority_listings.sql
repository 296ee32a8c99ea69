WITH chosen AS (
    SELECT *, avg(price) OVER () AS m
    FROM listings
    WHERE lower(state) = 'sierra añil' AND price >= 2000000 AND price < 5000000
), scored AS (
    SELECT *,
           CASE WHEN price IS NULL OR m IS NULL OR m <= 0 THEN 50
                ELSE 55 + 35 * greatest(0, 1 - abs(price - m) / m) END
           + CASE replace(lower(source_name), ' ', '_')
                  WHEN 'catastro_zumareno' THEN 22 WHEN 'tianguis_predial' THEN 18 WHEN 'moradiza.example' THEN 18
                  WHEN 'eumbral.example' THEN 15 WHEN 'aldaba_nueva' THEN 12 WHEN 'lotes_y_llavines' THEN 8
                  WHEN 'nidario_norte' THEN 6 WHEN 'avisos_dintel' THEN 5 ELSE 10 END
           + if(lower(listing_status) IN ('nuevo', 'new', 'active', 'available', 'disponible'), 15, 5)
           + if(lower(legal_status) IN ('libre', 'clear', 'sin gravamen', 'sin carga'), 10, 0)
           + if(trim(state, ' ') <> '', 5, 0) AS points,
           least(99, greatest(15, round(points * 99 / 142)))::INT AS priority_score
    FROM chosen
)
SELECT row_number() OVER (ORDER BY priority_score DESC, price, id)::INT AS row_no,
       id, title, state, price, property_type, source_name, source_url, priority_score,
       max(priority_score) OVER () AS max_priority_score
FROM scored
QUALIFY row_no <= 5
