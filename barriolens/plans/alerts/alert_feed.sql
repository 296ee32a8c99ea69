SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS row_no, * FROM monitoring_alerts
