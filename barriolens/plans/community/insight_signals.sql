WITH posts AS (
    SELECT *, DATE '2025-06-30' - published_at::DATE AS age FROM community_content WHERE age BETWEEN 1 AND 14
), topics AS (
    SELECT DISTINCT * EXCLUDE (keyword),
           lower(regexp_replace(keyword, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS topic
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM posts)
    WHERE topic <> ''
), counts AS (
    SELECT topic, count(*) FILTER (age <= 7) AS now, count(*) FILTER (age > 7) AS earlier FROM topics GROUP BY 1
), shares AS (
    SELECT municipality,
           count(*) FILTER (age <= 7 AND liked) / nullif(count(*) FILTER (age <= 7), 0) AS now,
           count(*) FILTER (age > 7 AND liked) / nullif(count(*) FILTER (age > 7), 0) AS earlier
    FROM (SELECT *, lower(sentiment) = 'positive' AS liked FROM posts WHERE municipality <> '')
    GROUP BY 1
)
SELECT 'trend' AS signal_type, topic AS subject, (now - earlier) / earlier * 100 AS metric
FROM counts WHERE earlier > 0 AND now > earlier * 1.05
UNION ALL
SELECT 'sentiment_shift', municipality, (now - earlier) * 100 FROM shares WHERE now <> earlier
UNION ALL
SELECT 'content_gap', topic, count(*)
FROM topics q
WHERE age <= 7 AND content_type IN ('questions_answers', 'housing_program_questions') AND NOT EXISTS (
    FROM community_content a
    WHERE a.content_type IN ('comments', 'public_video_comments') AND a.discussion_id <> ''
      AND a.source_name = q.source_name AND a.discussion_id = q.discussion_id
)
GROUP BY topic
