records AS MATERIALIZED (
    SELECT row_number() OVER () AS record_no, *
    FROM (
        SELECT 'patients' AS table_name, to_json(t) AS cells FROM patients_csv t
        UNION ALL SELECT 'appointments', to_json(t) FROM appointments_csv t
        UNION ALL SELECT 'lab_results', to_json(t) FROM lab_results_csv t
    )
),
cells AS (
    SELECT *,
        nullif(cells ->> column_name, '') AS cell,
        CASE WHEN column_name LIKE '%\_id' ESCAPE '\' THEN 'ID'
            WHEN column_name IN ('result_value', 'reference_min', 'reference_max') THEN 'NUMBER'
            WHEN column_name = 'date_of_birth' THEN 'DATE'
            WHEN column_name IN ('registered_at', 'scheduled_at', 'recorded_at') THEN 'TIMESTAMP'
            WHEN column_name IN ('is_active', 'is_abnormal') THEN 'BOOLEAN'
            ELSE 'TEXT' END AS form,
        CASE
            WHEN form = 'TEXT' THEN cell
            WHEN form = 'BOOLEAN' AND cell IN ('True', 'False') THEN cell
            WHEN form = 'ID' AND regexp_full_match(cell, '-?[0-9]{1,18}') THEN TRY_CAST(cell AS BIGINT)::VARCHAR
            WHEN form = 'NUMBER' AND regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
                THEN (TRY_CAST(cell AS DOUBLE) + 0)::VARCHAR
            WHEN form = 'DATE' AND length(cell) = 10 AND TRY_CAST(cell AS DATE)::VARCHAR = cell THEN cell
            WHEN form = 'TIMESTAMP' AND length(cell) = 19 AND TRY_CAST(cell AS TIMESTAMP)::VARCHAR = cell THEN cell
        END AS value
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM records JOIN tables USING (table_name))
),
typed AS (
    SELECT table_name, record_no,
        map_from_entries(list((column_name, value) ORDER BY column_name)) AS fields,
        any_value(value) FILTER (column_name = key_column) AS row_key,
        CASE WHEN bool_or(column_name = key_column AND cell IS NULL) THEN 'null_key'
            WHEN bool_or(cell IS NOT NULL AND value IS NULL AND form <> 'BOOLEAN') THEN 'bad_cell' END AS fault
    FROM cells
    GROUP BY table_name, record_no
),
screened AS (
    SELECT *,
        coalesce(fault, CASE
            WHEN count(DISTINCT to_json(fields)) OVER same_key > 1 THEN 'key_conflict'
            WHEN record_no > min(record_no) OVER same_key THEN 'repeat' END) AS rejection
    FROM typed
    WINDOW same_key AS (PARTITION BY table_name, row_key, fault)
),
good_patients AS (SELECT * FROM screened WHERE table_name = 'patients' AND rejection IS NULL),
with_patient AS (
    SELECT * FROM screened
    WHERE rejection IS NULL
        AND (fields['patient_id'] IS NULL OR fields['patient_id'] IN (SELECT row_key FROM good_patients))
),
loaded AS (
    SELECT * FROM with_patient
    WHERE fields['appointment_id'] IS NULL
        OR fields['appointment_id'] IN (SELECT row_key FROM with_patient WHERE table_name = 'appointments')
)
