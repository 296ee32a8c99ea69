SELECT row_number() OVER (ORDER BY p.published_at DESC NULLS LAST, p.id)::INT AS row_no,
       content_id AS id, coalesce(nullif(source_name, ''), 'Unknown') AS source,
       coalesce(nullif(municipality, ''), nullif(state, ''), 'Mexico') AS location,
       coalesce(replace(strftime(p.published_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'Unknown')
           AS published_at,
       'DISCUSSION' AS intent, coalesce(nullif(title, ''), 'Untitled discussion') AS question,
       coalesce(nullif(content, ''), 'No summary available.') AS summary, '' AS key_points,
       coalesce(nullif(p.sentiment, ''), 'Neutral') AS sentiment, 0 AS engagement,
       coalesce(source_url, '') AS url
FROM community_content p
QUALIFY row_no <= 20
