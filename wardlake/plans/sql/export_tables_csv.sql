WITH exported AS (
    SELECT 'patients' AS table_name, patient_id AS row_id,
        [patient_id::VARCHAR, first_name, last_name, date_of_birth::VARCHAR, gender, email, phone,
         strftime(registered_at, '%Y-%m-%d %H:%M:%S'), ['False', 'True'][is_active::INTEGER + 1]] AS parts
    FROM patients
    UNION ALL
    SELECT 'appointments', appointment_id,
        [appointment_id::VARCHAR, patient_id::VARCHAR, doctor_name, department,
         strftime(scheduled_at, '%Y-%m-%d %H:%M:%S'), status, notes]
    FROM appointments
    UNION ALL
    SELECT 'lab_results', result_id,
        [result_id::VARCHAR, patient_id::VARCHAR, appointment_id::VARCHAR, test_name,
         if(isfinite(result_value), result_value::VARCHAR, NULL), unit,
         if(isfinite(reference_min), reference_min::VARCHAR, NULL),
         if(isfinite(reference_max), reference_max::VARCHAR, NULL),
         ['False', 'True'][is_abnormal::INTEGER + 1], strftime(recorded_at, '%Y-%m-%d %H:%M:%S')]
    FROM lab_results
)
SELECT table_name, row_id, array_to_string([coalesce(part, '') FOR part IN parts], '|') AS cells FROM exported
