-- uses: tables, messages, changes
SELECT op, lsn, committed_at, result_id, patient_id, appointment_id, test_name, result_value, unit,
    reference_min, reference_max, is_abnormal, row_time AS recorded_at
FROM changes WHERE table_name = 'lab_results'
