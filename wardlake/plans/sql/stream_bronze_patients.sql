-- uses: tables, messages
SELECT op, patient_id, first_name, last_name, birth_days AS date_of_birth, gender, email, phone,
    time_micros AS registered_at, is_active
FROM bronze WHERE table_name = 'patients'
