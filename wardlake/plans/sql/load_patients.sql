-- uses: tables, deliveries
SELECT row_key::BIGINT AS patient_id, fields['first_name'] AS first_name, fields['last_name'] AS last_name,
    fields['date_of_birth']::DATE AS date_of_birth, fields['gender'] AS gender, fields['email'] AS email,
    fields['phone'] AS phone, fields['registered_at']::TIMESTAMP AS registered_at,
    fields['is_active']::BOOLEAN AS is_active
FROM loaded WHERE table_name = 'patients'
