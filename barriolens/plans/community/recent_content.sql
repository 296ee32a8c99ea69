SELECT row_number() OVER (ORDER BY published_at DESC NULLS LAST, id)::INT AS row_no, content_id, source_name,
       municipality, state, title, content, source_url, published_at, sentiment, extracted_keywords,
       engagement_metrics
FROM community_content
QUALIFY row_no <= 1000
