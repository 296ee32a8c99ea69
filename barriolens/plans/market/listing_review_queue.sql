WITH decisions AS (
    SELECT property_id AS id, entry_id, submitted_at AS changed_at, review_status,
           lag(review_status, 1, 'new') OVER (PARTITION BY property_id ORDER BY submitted_at, entry_id)
               AS previous_status
    FROM form_entries
    JOIN (VALUES ('open', 'new'), ('contacted', 'reviewed'), ('scheduled', 'approved'), ('perdido', 'rejected'),
                 ('closed', 'archived')) states(status, review_status) USING (status)
    WHERE form = 'followup'
), last_changes AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS changes
    FROM decisions WHERE review_status <> previous_status
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, entry_id DESC) = 1
), stated AS (
    SELECT * REPLACE (coalesce(review_status, 'new') AS review_status, coalesce(changes, 0) AS changes)
    FROM listings LEFT JOIN last_changes USING (id)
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
    FROM (SELECT *, avg(price) OVER (PARTITION BY review_status) AS m FROM stated)
)
SELECT id, review_status, changes, previous_status, changed_at, entry_id, priority_score,
       row_number() OVER (PARTITION BY review_status ORDER BY priority_score DESC, price NULLS LAST, id) AS row_no
FROM scored
