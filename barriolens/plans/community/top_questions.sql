SELECT 'q-' || row_number() OVER (ORDER BY count(*) DESC, question) AS id, question, count(*) AS mentions,
       'stable' AS trend
FROM (SELECT coalesce(nullif(title, ''), 'Untitled discussion') AS question FROM community_content)
GROUP BY question
ORDER BY mentions DESC, question
LIMIT 5
