WITH engaged AS (
    SELECT p.id, sum(try_cast(figure.value::VARCHAR AS DOUBLE)) AS figures
    FROM (SELECT id, try_cast(engagement_metrics AS JSON) AS metrics FROM community_content) p,
         json_each(p.metrics) figure
    WHERE json_type(p.metrics) = 'OBJECT' AND figure.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    GROUP BY p.id
)
SELECT id, coalesce(nullif(municipality, ''), nullif(state, ''), 'Mexico') AS location,
       coalesce(nullif(title, ''), 'Untitled discussion') AS question, published_at,
       coalesce(figures, 0) AS engagement
FROM community_content LEFT JOIN engaged USING (id)
ORDER BY engagement DESC, published_at DESC NULLS LAST, id
LIMIT 5
