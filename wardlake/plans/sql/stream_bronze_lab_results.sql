-- uses: tables, messages
SELECT op, result_id, patient_id, appointment_id, test_name, result_value::FLOAT AS result_value, unit,
    reference_min::FLOAT AS reference_min, reference_max::FLOAT AS reference_max, is_abnormal,
    time_micros AS recorded_at
FROM bronze WHERE table_name = 'lab_results'
