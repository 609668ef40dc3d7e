WITH people AS (SELECT patient_id FROM patients WHERE NOT is_active),
visits AS (SELECT appointment_id FROM appointments WHERE patient_id IN (SELECT * FROM people))
SELECT 'patients' AS table_name, patient_id AS row_id, 'inactive' AS cause FROM people
UNION ALL
SELECT 'appointments', appointment_id, 'patient' FROM visits
UNION ALL
SELECT 'lab_results', result_id, if(patient_id IN (SELECT * FROM people), 'patient', 'appointment')
FROM lab_results
WHERE patient_id IN (SELECT * FROM people) OR appointment_id IN (SELECT * FROM visits)
