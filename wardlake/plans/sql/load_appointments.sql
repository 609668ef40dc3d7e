-- uses: tables, deliveries
SELECT row_key::BIGINT AS appointment_id, fields['patient_id']::BIGINT AS patient_id,
    fields['doctor_name'] AS doctor_name, fields['department'] AS department,
    fields['scheduled_at']::TIMESTAMP AS scheduled_at, fields['status'] AS status, fields['notes'] AS notes
FROM loaded WHERE table_name = 'appointments'
