-- uses: tables, deliveries
SELECT row_key::BIGINT AS result_id, fields['patient_id']::BIGINT AS patient_id,
    fields['appointment_id']::BIGINT AS appointment_id, fields['test_name'] AS test_name,
    fields['result_value']::DOUBLE AS result_value, fields['unit'] AS unit,
    fields['reference_min']::DOUBLE AS reference_min, fields['reference_max']::DOUBLE AS reference_max,
    fields['is_abnormal']::BOOLEAN AS is_abnormal, fields['recorded_at']::TIMESTAMP AS recorded_at
FROM loaded WHERE table_name = 'lab_results'
