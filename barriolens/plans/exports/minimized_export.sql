SELECT kind, id, source_name, coalesce(source_url, '') AS source_url, coalesce(title, '') AS title,
       coalesce(person, '') AS display_name, price,
       if(lower(trim(coalesce(legal_status, ''), ' ')) IN ('', 'manual_review', 'pending', 'unknown'),
          'needs_review', 'reviewed') AS review_status
FROM (
    SELECT 'listing' AS kind, id, source_name, source_url, title, broker_name AS person, price, legal_status
    FROM listings
    UNION ALL
    SELECT 'community', id, source_name, source_url, title, author_display_name, asking_price, legal_status
    FROM community_content
)
