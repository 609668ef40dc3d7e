SELECT 'appointments' AS child_table, 'patient_id' AS fk_column, patient_id AS missing_id, count(*) AS n_rows
FROM appointments ANTI JOIN patients USING (patient_id) WHERE patient_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'lab_results', 'patient_id', patient_id, count(*)
FROM lab_results ANTI JOIN patients USING (patient_id) WHERE patient_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'lab_results', 'appointment_id', appointment_id, count(*)
FROM lab_results ANTI JOIN appointments USING (appointment_id) WHERE appointment_id IS NOT NULL GROUP BY ALL
