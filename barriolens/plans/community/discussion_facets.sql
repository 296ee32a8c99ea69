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
), topics AS (
    SELECT DISTINCT * EXCLUDE (keyword),
           lower(regexp_replace(keyword, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS topic
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM community_content)
    WHERE topic <> ''
)
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS row_no
FROM (
    SELECT 'intent' AS facet, intent AS facet_value FROM tagged
    UNION SELECT 'location', coalesce(nullif(municipality, ''), nullif(state, ''), 'Mexico') FROM tagged
    UNION SELECT 'source', coalesce(nullif(source_name, ''), 'Unknown') FROM tagged
    UNION SELECT 'topic', topic FROM topics WHERE DATE '2025-06-30' - published_at::DATE BETWEEN 1 AND 90
)
