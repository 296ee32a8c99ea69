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
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM tagged)
    WHERE topic <> ''
), counts AS (
    SELECT lower(replace(intent, '_INTENT', '')) AS intent, topic AS concern, count(*) AS mentions
    FROM topics
    WHERE topics.intent <> 'DISCUSSION'
    GROUP BY ALL
)
SELECT *, mentions / sum(mentions) OVER (PARTITION BY intent) * 100 AS percentage,
       row_number() OVER (PARTITION BY intent ORDER BY mentions DESC, concern) AS row_no
FROM counts
