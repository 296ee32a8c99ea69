SELECT municipality, platform, count(*) OVER (PARTITION BY municipality, platform) AS posts,
       count(*) OVER place AS total_posts,
       avg(CASE lower(sentiment) WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) OVER place * 100
           AS net_sentiment,
       published_at AS last_published_at, source_url AS latest_url, author_display_name AS latest_author
FROM community_content
WHERE published_at IS NOT NULL
  AND regexp_matches(source_url, '[^\s\v\pZ\x85]') AND regexp_matches(author_display_name, '[^\s\v\pZ\x85]')
  AND regexp_matches(platform, '[^\s\v\pZ\x85]') AND regexp_matches(municipality, '[^\s\v\pZ\x85]')
WINDOW place AS (PARTITION BY municipality)
QUALIFY row_number() OVER (PARTITION BY municipality, platform ORDER BY published_at DESC, id) = 1
