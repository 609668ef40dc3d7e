-- uses: tables, deliveries
WITH delivered AS (
    SELECT row_key::BIGINT AS patient_id, fields['first_name'] AS first_name, fields['last_name'] AS last_name,
        fields['date_of_birth']::DATE AS date_of_birth, fields['gender'] AS gender, fields['email'] AS email,
        fields['phone'] AS phone, fields['registered_at']::TIMESTAMP AS registered_at,
        fields['is_active']::BOOLEAN AS is_active
    FROM good_patients
)
SELECT *, 'kept' AS action FROM patients WHERE patient_id NOT IN (SELECT patient_id FROM delivered)
UNION ALL
SELECT *, 'unchanged' FROM (SELECT * FROM delivered INTERSECT SELECT * FROM patients)
UNION ALL
SELECT *, if(patient_id IN (SELECT patient_id FROM patients), 'updated', 'inserted')
FROM (SELECT * FROM delivered EXCEPT SELECT * FROM patients)
