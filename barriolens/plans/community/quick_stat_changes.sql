WITH posts AS (
    SELECT source_name, nullif(municipality, '') AS place, DATE '2025-06-30' - published_at::DATE AS age,
           CASE lower(sentiment) WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS polarity,
           max(age) OVER (PARTITION BY source_name) AS source_age,
           max(age) OVER (PARTITION BY municipality) AS place_age
    FROM community_content
), figures AS (
    SELECT n, count(*) FILTER (age <= n) AS now, nullif(count(*) FILTER (age > n), 0) AS earlier,
           count(DISTINCT source_name) FILTER (age <= n) AS sources,
           count(DISTINCT source_name) FILTER (source_age <= n) AS new_sources,
           count(DISTINCT place) FILTER (age <= n) AS places,
           count(DISTINCT place) FILTER (place_age <= n) AS new_places,
           coalesce(avg(polarity) FILTER (age <= n) * 100, 0) AS net,
           avg(polarity) FILTER (age > n) * 100 AS earlier_net
    FROM (VALUES (7), (30), (90)) periods(n) LEFT JOIN posts ON age BETWEEN 1 AND 2 * n
    GROUP BY n
)
SELECT n AS period_days, unnest(['questions', 'sources', 'topics', 'sentiment']) AS metric,
       unnest([now, sources, places, net]) AS metric_value,
       unnest([(now - earlier) / earlier * 100, new_sources, new_places, net - earlier_net]) AS metric_change
FROM figures
