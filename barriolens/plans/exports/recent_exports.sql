SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id)::INT AS row_no,
       id, created_at, report_type, format, filename, filters, status
FROM export_history
QUALIFY row_no <= 20
