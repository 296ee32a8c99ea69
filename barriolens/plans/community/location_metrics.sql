WITH posts AS (
    SELECT municipality, lower(coalesce(nullif(sentiment, ''), 'neutral')) AS sentiment,
           DATE '2025-06-30' - published_at::DATE AS age
    FROM community_content
    WHERE municipality <> '' AND age BETWEEN 1 AND 180
), counts AS (
    SELECT municipality, count(*) FILTER (age <= 90) AS mentions, count(*) FILTER (age > 90) AS previous_mentions,
           (mentions - previous_mentions) / nullif(previous_mentions, 0) * 100 AS growth_percent
    FROM posts
    GROUP BY 1
), moods AS (
    SELECT municipality, sentiment FROM posts WHERE age <= 90 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY municipality ORDER BY count(*) DESC, sentiment) = 1
), centres AS (
    SELECT municipality, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM listings
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY 1
)
SELECT municipality AS neighborhood, mentions, previous_mentions, growth_percent, sentiment, latitude, longitude,
       row_number() OVER (ORDER BY mentions DESC, municipality) AS volume_rank,
       row_number() OVER (ORDER BY growth_percent DESC NULLS LAST, municipality) AS growth_rank
FROM counts JOIN moods USING (municipality) LEFT JOIN centres USING (municipality)
