-- uses: tables, messages, changes
SELECT result_id, patient_id, test_name, result_value::FLOAT AS result_value, unit,
    reference_min::FLOAT AS reference_min, reference_max::FLOAT AS reference_max, lsn
FROM last_changes WHERE table_name = 'lab_results' AND op <> 'd' AND is_abnormal
