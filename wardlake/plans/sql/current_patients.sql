-- uses: tables, messages, changes
SELECT patient_id, first_name, last_name, date_of_birth, gender, email, phone, row_time AS registered_at, is_active
FROM last_changes WHERE table_name = 'patients' AND op <> 'd'
