-- uses: tables, messages
SELECT patient_id, first_name, last_name,
    floor((DATE '2026-06-01' - DATE '1970-01-01' - birth_days) / 365)::BIGINT AS age, gender, is_active
FROM silver WHERE table_name = 'patients'
