WITH notes AS (
    SELECT entry_id, property_id,
           regexp_replace(coalesce(notes, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS note,
           coalesce(status, 'open') AS status, next_follow_up, submitted_at AS created_at
    FROM form_entries
    WHERE form = 'followup'
)
SELECT *, CASE WHEN note = '' THEN 'blank_note'
               WHEN status NOT IN ('open', 'contacted', 'scheduled', 'closed') THEN 'bad_status'
               WHEN property_id IN (SELECT id FROM listings) THEN 'appended'
               ELSE 'unknown_listing' END AS outcome
FROM notes
