-- uses: tables, messages
SELECT op, appointment_id, patient_id, doctor_name, department, time_micros AS scheduled_at, status, notes
FROM bronze WHERE table_name = 'appointments'
