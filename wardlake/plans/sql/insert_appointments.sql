SELECT request_id, accepted,
    CASE WHEN accepted THEN (SELECT coalesce(max(appointment_id), 0) FROM appointments)
        + row_number() OVER (PARTITION BY accepted ORDER BY request_id) END AS appointment_id,
    patient_id, doctor_name, department, scheduled_at, status, notes
FROM (
    SELECT DISTINCT *, EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = r.patient_id) AS accepted
    FROM insert_requests r WHERE target = 'appointments'
)
