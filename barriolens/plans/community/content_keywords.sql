SELECT id, lower(regexp_replace(keyword, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS topic,
       min(item_no)::INT AS first_item_no, published_at
FROM (
    SELECT id, published_at, unnest(extracted_keywords) AS keyword,
           generate_subscripts(extracted_keywords, 1) AS item_no
    FROM community_content
)
WHERE topic <> ''
GROUP BY ALL
