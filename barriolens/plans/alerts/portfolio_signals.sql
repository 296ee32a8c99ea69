SELECT id, broker, municipality, created_at, count(*) OVER recent AS portfolio_size,
       sum(greatest(price, 0)) OVER recent::DECIMAL(28, 2) AS portfolio_value,
       'PORTFOLIO_TRANSACTION' AS rule_type, 'MEDIUM' AS severity,
       legal_status IS NOT DISTINCT FROM 'manual_review' AS low_confidence
FROM (
    SELECT *, lower(regexp_replace(broker_name, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS broker
    FROM listings
)
WHERE created_at IS NOT NULL AND broker <> '' AND regexp_matches(municipality, '[^\s\v\pZ\x85]')
WINDOW recent AS (PARTITION BY broker, municipality ORDER BY created_at RANGE INTERVAL 720 HOURS PRECEDING)
QUALIFY portfolio_size >= 2
