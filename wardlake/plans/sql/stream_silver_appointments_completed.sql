-- uses: tables, messages
SELECT appointment_id, patient_id, department, doctor_name, status FROM silver WHERE table_name = 'appointments'
