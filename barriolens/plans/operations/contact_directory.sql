WITH contacts AS (
    SELECT entry_id,
           regexp_replace(coalesce(contact_name, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS name,
           contact_role AS role,
           regexp_replace(coalesce(company, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS company,
           regexp_replace(coalesce(phone, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS phone,
           regexp_replace(coalesce(email, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS email,
           regexp_replace(coalesce(contact_location, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS location,
           regexp_replace(coalesce(notes, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS notes
    FROM form_entries
    WHERE form = 'contact'
)
SELECT row_number() OVER (ORDER BY name, entry_id) AS row_no, * FROM contacts WHERE name <> '' AND role IS NOT NULL
