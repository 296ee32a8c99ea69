WITH supply AS (
    SELECT state, municipality, colonia, count(*) AS listings,
           [count(*) FILTER (price > 0 AND price < 2e6), count(*) FILTER (price >= 2e6 AND price < 5e6),
            count(*) FILTER (price >= 5e6 AND price < 1e7), count(*) FILTER (price >= 1e7 AND price < 2e7),
            count(*) FILTER (price >= 2e7)] AS band_counts,
           median(price::DOUBLE) FILTER (price > 0) AS median_price,
           median(days) FILTER (days >= 0) AS median_days
    FROM (SELECT *, last_seen_at::DATE - created_at::DATE AS days FROM listings)
    WHERE regexp_matches(state, '[^\s\v\pZ\x85]')
      AND regexp_matches(municipality, '[^\s\v\pZ\x85]') AND regexp_matches(colonia, '[^\s\v\pZ\x85]')
    GROUP BY 1, 2, 3
), talk AS (
    SELECT state, municipality, neighborhood AS colonia, count(*) AS said,
           count(*) FILTER (lower(sentiment) = 'positive') AS liked,
           count(*) FILTER (lower(sentiment) = 'negative') AS disliked,
           list_sort(list_distinct(flatten(list(housing_program_references)))) AS named
    FROM community_content
    WHERE DATE '2025-06-30' - published_at::DATE BETWEEN 1 AND 14
    GROUP BY 1, 2, 3
)
SELECT supply.*, coalesce(said, 0) AS posts, coalesce(liked, 0) AS positive_posts,
       coalesce(disliked, 0) AS negative_posts,
       [name FOR name IN coalesce(named, []) IF regexp_matches(name, '[^\s\v\pZ\x85]')] AS programs,
       if(said IS NULL, 'No community activity in past 14 days', NULL) AS note
FROM supply LEFT JOIN talk USING (state, municipality, colonia)
