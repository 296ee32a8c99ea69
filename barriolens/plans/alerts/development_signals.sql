WITH marks(topic, words) AS (VALUES
    ('development', ['desarrollo', 'preventa', 'torres']), ('zoning', ['zonificación']),
    ('infrastructure', ['infraestructura', 'autopista', 'puente', 'drenaje', 'transporte']),
    ('permit', ['permiso'])
)
SELECT id, topic, municipality, published_at, 'DEV_ZONING_SIGNAL' AS rule_type, 'MEDIUM' AS severity,
       legal_status IS NOT DISTINCT FROM 'manual_review' AS low_confidence,
       count(*) OVER recent AS week_alerts, count(*) OVER recent >= 3 AS digest
FROM community_content
JOIN marks ON list_has_any(regexp_extract_all(lower(concat_ws(' ', title, content)), '[\pL\pN]+'), words)
WHERE source_type = 'local_news' AND content_type = 'articles' AND published_at IS NOT NULL
  AND regexp_matches(municipality, '[^\s\v\pZ\x85]')
WINDOW recent AS (PARTITION BY municipality, topic ORDER BY published_at RANGE INTERVAL 168 HOURS PRECEDING)
