-- uses: tables, messages, changes
SELECT appointment_id, patient_id, doctor_name, department, row_time AS scheduled_at, status, notes, lsn
FROM last_changes WHERE table_name = 'appointments' AND op <> 'd'
