WITH questions AS (
    SELECT question, list_distinct(regexp_extract_all(question, '[\pL\pN]+')) AS words
    FROM (
        SELECT DISTINCT lower(regexp_replace(title, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS question
        FROM community_content
    )
    WHERE len(words) > 0
), pairs AS (
    SELECT a.question, b.question AS similar_question, len(list_intersect(a.words, b.words)) AS shared,
           shared / (len(a.words) + len(b.words) - shared) AS similarity
    FROM questions a JOIN questions b ON a.question <> b.question
)
SELECT question, similar_question,
       row_number() OVER (PARTITION BY question ORDER BY similarity DESC, similar_question)::INT AS row_no,
       similarity
FROM pairs
WHERE similarity >= 0.6
QUALIFY row_no <= 5
