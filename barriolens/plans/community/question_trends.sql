WITH questions AS (
    SELECT title AS question, count(*) FILTER (age <= 7) AS mentions,
           count(*) FILTER (age BETWEEN 8 AND 14) AS previous_mentions,
           min(published_at) AS first_seen, max(published_at) AS last_seen
    FROM (SELECT *, DATE '2025-06-30' - published_at::DATE AS age FROM community_content)
    WHERE age >= 1 AND regexp_matches(title, '[^\s\v\pZ\x85]')
    GROUP BY title
)
SELECT row_number() OVER (ORDER BY mentions DESC, question)::INT AS row_no, question, mentions, previous_mentions,
       CASE WHEN previous_mentions = 0 THEN 'new' WHEN mentions > previous_mentions * 1.05 THEN 'up'
            WHEN mentions < previous_mentions * 0.95 THEN 'down' ELSE 'stable' END AS trend,
       first_seen, last_seen
FROM questions
WHERE mentions > 0
QUALIFY row_no <= 5
