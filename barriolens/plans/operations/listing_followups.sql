SELECT l.id AS property_id,
       count(f.id) OVER (PARTITION BY l.id ORDER BY f.created_at DESC NULLS FIRST, f.id) AS note_no,
       coalesce(nullif(l.title, ''), 'Untitled listing') AS title,
       coalesce(nullif(l.address, ''), l.municipality, '') AS place,
       l.price, f.id AS followup_id, f.note, f.status, f.next_follow_up, f.created_at
FROM listings l LEFT JOIN property_followups f ON f.property_id = l.id
