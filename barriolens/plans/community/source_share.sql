SELECT coalesce(nullif(source_name, ''), 'Unknown') AS source, count(*) AS discussion_count,
       count(*) AS questions, count(*) / sum(count(*)) OVER () * 100 AS percentage, 'stable' AS trend
FROM community_content
GROUP BY 1
