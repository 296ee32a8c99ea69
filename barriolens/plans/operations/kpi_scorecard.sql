WITH daily AS (
    SELECT metric_date, coalesce(properties_added, 0) AS properties_added,
           coalesce(appointments, 0) AS appointments
    FROM form_entries
    WHERE form = 'kpi' AND metric_date >= DATE '2025-05-31' AND least(properties_added, appointments, 0) = 0
    QUALIFY row_number() OVER (PARTITION BY metric_date ORDER BY submitted_at DESC, entry_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY metric_date DESC)::INT AS row_no, *,
       sum(appointments) OVER ()::BIGINT AS total_appointments,
       avg(properties_added) OVER () AS avg_properties_added,
       20 AS daily_properties_target, 10 AS weekly_appointments_target
FROM daily
