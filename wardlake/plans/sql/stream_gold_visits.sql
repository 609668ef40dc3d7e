-- uses: tables, messages, changes
WITH live AS (SELECT * FROM last_changes WHERE op <> 'd'),
results AS (
    SELECT appointment_id, count(*) AS n_results, count(*) FILTER (is_abnormal) AS n_abnormal
    FROM live WHERE table_name = 'lab_results' GROUP BY appointment_id
)
SELECT a.appointment_id, a.patient_id, a.department, a.row_time AS scheduled_at, a.status,
    p.row_id IS NOT NULL AS patient_found, p.last_name, p.date_of_birth, p.is_active,
    coalesce(n_results, 0) AS n_results, coalesce(n_abnormal, 0) AS n_abnormal
FROM (FROM live WHERE table_name = 'appointments') a
LEFT JOIN (FROM live WHERE table_name = 'patients') p ON p.row_id = a.patient_id
LEFT JOIN results r ON r.appointment_id = a.appointment_id
