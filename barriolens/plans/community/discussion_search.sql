WITH tagged AS (
    SELECT *, CASE WHEN list_has_any(labels, ['compra', 'comprar', 'compro']) THEN 'BUYING_INTENT'
                   WHEN list_has_any(labels, ['venta', 'vender', 'vendo']) THEN 'SELLING_INTENT'
                   WHEN list_has_any(labels, ['renta', 'rentar', 'alquiler']) THEN 'RENTING_INTENT'
                   WHEN list_has_any(words, ['compra', 'comprar', 'compro']) THEN 'BUYING_INTENT'
                   WHEN list_has_any(words, ['venta', 'vender', 'vendo']) THEN 'SELLING_INTENT'
                   WHEN list_has_any(words, ['renta', 'rentar', 'alquiler']) THEN 'RENTING_INTENT'
                   ELSE 'DISCUSSION' END AS intent
    FROM (
        SELECT *, regexp_extract_all(lower(transaction_context), '[\pL\pN]+') AS labels,
               regexp_extract_all(lower(concat_ws(' ', title, content)), '[\pL\pN]+') AS words
        FROM community_content
    )
), engaged AS (
    SELECT p.id, sum(try_cast(figure.value::VARCHAR AS DOUBLE)) AS figures
    FROM (SELECT id, try_cast(engagement_metrics AS JSON) AS metrics FROM community_content) p,
         json_each(p.metrics) figure
    WHERE json_type(p.metrics) = 'OBJECT' AND figure.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    GROUP BY p.id
), hits AS (
    SELECT id, coalesce(nullif(municipality, ''), nullif(state, ''), 'Mexico') AS location,
           coalesce(nullif(title, ''), 'Untitled discussion') AS question, published_at,
           coalesce(figures, 0) AS engagement, unnest(['recent', 'engagement', 'location']) AS sort_by
    FROM tagged LEFT JOIN engaged USING (id)
    WHERE source_name = 'Foro Ladrillar' AND intent = 'BUYING_INTENT'
      AND contains(lower(question || ' ' || coalesce(nullif(content, ''), 'No summary available.')), 'lo de')
)
SELECT sort_by, row_number() OVER sorted AS row_no, (row_number() OVER sorted + 4) // 5 AS page_no,
       * EXCLUDE (sort_by)
FROM hits
WINDOW sorted AS (
    PARTITION BY sort_by
    ORDER BY if(sort_by = 'engagement', engagement, 0) DESC, if(sort_by = 'location', location, ''),
             published_at DESC NULLS LAST, id
)
