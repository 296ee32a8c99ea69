WITH checked AS (
    SELECT state, municipality, neighborhood,
           CASE lower(sentiment) WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS polarity,
           regexp_extract_all(lower(concat_ws(' ', title, content)), '[\pL\pN]+') AS words,
           unnest(['safety', 'amenities', 'development', 'gentrification']) AS aspect,
           unnest([['seguridad', 'robos', 'vigilancia'], ['amenidades', 'escuelas', 'parques'],
                   ['desarrollo', 'infraestructura', 'obra'], ['gentrificación', 'plusvalía']]) AS marks
    FROM community_content
    WHERE DATE '2025-06-30' - published_at::DATE BETWEEN 1 AND 30 AND regexp_matches(state, '[^\s\v\pZ\x85]')
      AND regexp_matches(municipality, '[^\s\v\pZ\x85]') AND regexp_matches(neighborhood, '[^\s\v\pZ\x85]')
)
SELECT state, municipality, neighborhood, aspect, count(*) FILTER (list_has_any(words, marks)) AS mentions,
       avg(polarity) FILTER (list_has_any(words, marks)) * 100 AS net_sentiment,
       CASE sign(net_sentiment) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral'
            ELSE 'insufficient data' END AS gauge
FROM checked
GROUP BY 1, 2, 3, 4
