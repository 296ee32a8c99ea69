WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), spread AS (
    SELECT *, regexp_replace(line, '^[ \t\r\v\f\xA0]+|[ \t\r\v\f\xA0]+$', '', 'g') AS bare,
           bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS is_shared
    FROM lines
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_shared), '') AS text,
           count(*) AS n_lines, count(*) FILTER (is_shared) AS n_removed
    FROM spread
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
