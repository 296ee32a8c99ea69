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
), posts AS (
    SELECT *, DATE '2025-06-30' - published_at::DATE AS age FROM tagged
), topics AS (
    SELECT DISTINCT * EXCLUDE (keyword),
           lower(regexp_replace(keyword, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS topic
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM posts)
    WHERE topic <> ''
), records(section_name, amount) AS (
    (SELECT 'Trending Questions', count(*) FROM posts
     GROUP BY coalesce(nullif(title, ''), 'Untitled discussion') ORDER BY 2 DESC LIMIT 5)
    UNION ALL
    SELECT 'Sources', count(*) FROM posts GROUP BY coalesce(nullif(source_name, ''), 'Unknown')
    UNION ALL
    SELECT unnest(['Topics', 'Trends']), count(*) FILTER (age <= 90) FROM topics
    WHERE age BETWEEN 1 AND 180 GROUP BY topic
    UNION ALL
    SELECT 'Sentiment', count(*) FROM posts WHERE age BETWEEN 1 AND 30 GROUP BY age
    UNION ALL
    SELECT 'Concerns', count(*) FROM topics WHERE intent <> 'DISCUSSION' GROUP BY intent, topic
    UNION ALL
    SELECT 'Discussions', length(coalesce(nullif(content, ''), 'No summary available.')) FROM posts
    WHERE age BETWEEN 1 AND 90 AND coalesce(nullif(municipality, ''), state) = 'Villa Zúmara'
      AND coalesce(sentiment, '') IN ('', 'Neutral')
    UNION ALL
    SELECT 'Neighborhoods', count(*) FROM posts WHERE age BETWEEN 1 AND 90 AND municipality <> ''
    GROUP BY municipality
), sections(section_name) AS (VALUES
    ('Trending Questions'), ('Sources'), ('Topics'), ('Sentiment'), ('Concerns'), ('Discussions'), ('Trends'),
    ('Neighborhoods')
)
SELECT section_name, count(amount) AS records, coalesce(sum(amount), 0)::BIGINT AS total
FROM sections LEFT JOIN records USING (section_name)
GROUP BY 1
