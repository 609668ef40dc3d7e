source_rows AS (
    SELECT 'patients' AS table_name, patient_id AS row_id, is_active::VARCHAR AS marker,
        date_of_birth <= DATE '2008-06-05' AS meets_rule
    FROM patients
    UNION ALL SELECT 'appointments', appointment_id, status, status = 'completed' FROM appointments
    UNION ALL SELECT 'lab_results', result_id, is_abnormal::VARCHAR, is_abnormal FROM lab_results
)
