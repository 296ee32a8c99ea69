WITH checks AS (
    SELECT 'listings' AS table_name, source_name, unnest(map_entries(MAP {
        'source_url': regexp_matches(source_url, '[^\s\v\pZ\x85]'),
        'title': regexp_matches(title, '[^\s\v\pZ\x85]'),
        'price': price <> 0,
        'property_type': regexp_matches(property_type, '[^\s\v\pZ\x85]'),
        'square_meters': square_meters <> 0,
        'state': regexp_matches(state, '[^\s\v\pZ\x85]'),
        'municipality': regexp_matches(municipality, '[^\s\v\pZ\x85]'),
        'colonia': regexp_matches(colonia, '[^\s\v\pZ\x85]'),
        'latitude': latitude IS NOT NULL,
        'longitude': longitude IS NOT NULL,
        'broker_name': regexp_matches(broker_name, '[^\s\v\pZ\x85]'),
        'legal_status': regexp_matches(legal_status, '[^\s\v\pZ\x85]')})) AS filled
    FROM listings
    UNION ALL
    SELECT 'community_content', source_name, unnest(map_entries(MAP {
        'source_url': regexp_matches(source_url, '[^\s\v\pZ\x85]'),
        'content': regexp_matches(content, '[^\s\v\pZ\x85]'),
        'author_display_name': regexp_matches(author_display_name, '[^\s\v\pZ\x85]'),
        'published_at': published_at IS NOT NULL,
        'platform': regexp_matches(platform, '[^\s\v\pZ\x85]'),
        'municipality': regexp_matches(municipality, '[^\s\v\pZ\x85]'),
        'sentiment': regexp_matches(sentiment, '[^\s\v\pZ\x85]'),
        'extracted_keywords': len(extracted_keywords) > 0}))
    FROM community_content
)
SELECT table_name, source_name, filled.key AS field_name, count(*) AS total_rows,
       count(*) FILTER (filled.value IS NOT TRUE) AS missing_rows,
       missing_rows / total_rows * 100 AS missing_percent
FROM checks
GROUP BY 1, 2, 3
