listed AS (
    SELECT 'patients' AS table_name, patient_id AS row_id, request_id FROM update_requests
    UNION SELECT 'appointments', appointment_id, request_id FROM update_requests
    UNION SELECT 'lab_results', result_id, request_id FROM update_requests
),
updates AS (
    SELECT table_name, row_id, count(*) AS n_statements, marker AS old_value,
        CASE WHEN table_name = 'patients' THEN 'false'
            WHEN table_name = 'appointments' THEN 'completed'
            ELSE ((marker = 'true') <> (count(*) % 2 = 1))::VARCHAR END AS new_value
    FROM source_rows JOIN listed USING (table_name, row_id)
    GROUP BY table_name, row_id, marker
)
