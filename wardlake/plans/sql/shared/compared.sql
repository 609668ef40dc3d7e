stored AS (
    SELECT 'patients' AS table_name, patient_id AS row_id, to_json(t) AS stored_row FROM patients t
    UNION ALL SELECT 'appointments', appointment_id, to_json(t) FROM appointments t
    UNION ALL SELECT 'lab_results', result_id, to_json(t) FROM lab_results t
),
logged AS (
    SELECT table_name, row_id, lsn, CASE WHEN op <> 'd' THEN to_json(struct_pack(
        patient_id, appointment_id, result_id, first_name, last_name, date_of_birth, gender, email, phone, is_active,
        doctor_name, department, status, notes, test_name, result_value, unit, reference_min, reference_max,
        is_abnormal, registered_at := row_time, scheduled_at := row_time, recorded_at := row_time)) END AS logged_row
    FROM last_changes
),
compared AS (
    SELECT table_name, row_id,
        CASE WHEN logged_row IS NULL THEN 'missing_in_log' WHEN stored_row IS NULL THEN 'extra_in_log'
            ELSE 'different' END AS kind,
        CASE WHEN kind = 'different' THEN array_to_string([
            field FOR field IN json_keys(stored_row)
            IF json_extract_string(stored_row, field) IS DISTINCT FROM json_extract_string(logged_row, field)
        ], ',') END AS differing_columns,
        lsn AS last_lsn
    FROM stored FULL JOIN logged USING (table_name, row_id)
    WHERE stored_row IS NOT NULL OR logged_row IS NOT NULL
)
