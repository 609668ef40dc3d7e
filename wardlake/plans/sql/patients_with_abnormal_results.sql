SELECT patient_id, concat_ws(' ', first_name, last_name) AS full_name, lower(email) AS email, phone
FROM patients WHERE is_active AND patient_id IN (SELECT patient_id FROM lab_results WHERE is_abnormal)
