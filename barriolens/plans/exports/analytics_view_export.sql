WITH shown AS (
    SELECT *, coalesce(nullif(title, ''), 'Untitled discussion') AS question,
           regexp_extract_all(lower(transaction_context), '[\pL\pN]+') AS labels,
           regexp_extract_all(lower(concat_ws(' ', title, content)), '[\pL\pN]+') AS words
    FROM community_content
    WHERE DATE '2025-06-30' - published_at::DATE BETWEEN 1 AND 30
), hits AS (
    SELECT *, CASE WHEN list_has_any(labels, ['compra', 'comprar', 'compro']) THEN 'buying'
                   WHEN list_has_any(labels, ['venta', 'vender', 'vendo']) THEN 'selling'
                   WHEN list_has_any(labels, ['renta', 'rentar', 'alquiler']) THEN 'renting'
                   WHEN list_has_any(words, ['compra', 'comprar', 'compro']) THEN 'buying'
                   WHEN list_has_any(words, ['venta', 'vender', 'vendo']) THEN 'selling'
                   WHEN list_has_any(words, ['renta', 'rentar', 'alquiler']) THEN 'renting' END AS intent
    FROM shown
    WHERE contains(lower(question || ' ' || coalesce(nullif(content, ''), 'No summary available.')), 'crédito')
), topics AS (
    SELECT DISTINCT id, intent, lower(regexp_replace(keyword, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS topic
    FROM (SELECT id, intent, unnest(extracted_keywords) AS keyword FROM hits)
    WHERE topic <> '' AND intent IS NOT NULL
), counted AS (
    SELECT 'questions' AS widget, question AS item, count(*) AS mentions, NULL::DOUBLE AS percentage
    FROM hits GROUP BY question
    UNION ALL
    SELECT 'locations', municipality, count(*), NULL FROM hits WHERE municipality IS NOT NULL GROUP BY municipality
    UNION ALL
    SELECT 'sources', coalesce(nullif(source_name, ''), 'Unknown') AS source, count(*),
           count(*) / sum(count(*)) OVER () * 100
    FROM hits GROUP BY source
    UNION ALL
    SELECT 'concerns', intent || ':' || topic, count(*), count(*) / sum(count(*)) OVER (PARTITION BY intent) * 100
    FROM topics GROUP BY intent, topic
)
SELECT widget, row_number() OVER (PARTITION BY widget ORDER BY mentions DESC, item) AS row_no,
       item, mentions, percentage
FROM counted
QUALIFY NOT (widget = 'questions' AND row_no > 5 OR widget = 'locations' AND row_no > 10)
UNION ALL
SELECT 'discussions', row_number() OVER (ORDER BY published_at DESC, id), id::VARCHAR, 1, NULL FROM hits
UNION ALL
SELECT 'sentiment', row_number() OVER (ORDER BY day), day::VARCHAR, count(*),
       count(*) FILTER (lower(sentiment) = 'positive') / count(*) * 100
FROM (SELECT published_at::DATE AS day, sentiment FROM hits)
GROUP BY day
