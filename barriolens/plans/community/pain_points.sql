WITH phrases(pain_point, pattern) AS (VALUES
    ('urgency', 'urgente|remate|liquidación'), ('financing', 'no tengo crédito'), ('interest_rate', 'interés'),
    ('legal', 'escrituración'), ('agent', 'mal asesor')
), counts AS (
    SELECT municipality, pain_point, count(*) FILTER (age <= 7) AS now, count(*) FILTER (age > 7) AS earlier
    FROM (SELECT *, DATE '2025-06-30' - published_at::DATE AS age FROM community_content)
    JOIN phrases ON regexp_matches(lower(title), pattern) OR regexp_matches(lower(content), pattern)
    WHERE age BETWEEN 1 AND 14 AND regexp_matches(municipality, '[^\s\v\pZ\x85]')
    GROUP BY ALL
)
SELECT municipality, if(now < 3, 'other', pain_point) AS pain_point, sum(now)::BIGINT AS mentions,
       sum(earlier)::BIGINT AS previous_mentions,
       (mentions - previous_mentions) / nullif(previous_mentions, 0) * 100 AS growth_percent
FROM counts
GROUP BY 1, 2
HAVING mentions > 0
