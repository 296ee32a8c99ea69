SELECT metric_date, coalesce(properties_added, 0) AS properties_added, coalesce(appointments, 0) AS appointments,
       regexp_replace(coalesce(notes, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS notes,
       min(submitted_at) OVER (PARTITION BY metric_date) AS created_at
FROM form_entries
WHERE form = 'kpi' AND metric_date IS NOT NULL AND least(properties_added, appointments, 0) = 0
QUALIFY row_number() OVER (PARTITION BY metric_date ORDER BY submitted_at DESC, entry_id DESC) = 1
