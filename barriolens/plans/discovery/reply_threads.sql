WITH RECURSIVE links AS (
    SELECT c.id, min(p.id) AS parent_id
    FROM community_content c
    LEFT JOIN (FROM community_content WHERE regexp_matches(source_url, '[^\s\v\pZ\x85]')) p
      ON p.source_name = c.source_name AND p.source_url = c.parent_url AND p.id <> c.id
    GROUP BY c.id
), rooted AS (
    SELECT id, id AS root_id, 0 AS depth FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT l.id, r.root_id, r.depth + 1 FROM links l JOIN rooted r ON r.id = l.parent_id
)
FROM links LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM rooted) USING (id)
