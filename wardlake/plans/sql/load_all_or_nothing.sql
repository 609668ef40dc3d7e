-- uses: tables, deliveries, sources
WITH judged AS (
    SELECT table_name,
        fault IS NOT NULL
        OR count(*) OVER (PARTITION BY table_name, row_key) > 1
        OR fields['patient_id'] IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM typed p WHERE p.table_name = 'patients' AND p.row_key = t.fields['patient_id'])
        OR fields['appointment_id'] IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM typed p WHERE p.table_name = 'appointments' AND p.row_key = t.fields['appointment_id'])
        AS faulty
    FROM typed t
)
SELECT table_name,
    (SELECT count(*) FROM source_rows s WHERE s.table_name = t.table_name) AS rows_before,
    (SELECT count(*) FROM judged j WHERE j.table_name = t.table_name) AS rows_delivered,
    (SELECT count(*) FROM judged j WHERE j.table_name = t.table_name AND faulty) AS faulty_rows,
    NOT EXISTS (SELECT 1 FROM judged WHERE faulty) AS committed,
    CASE WHEN EXISTS (SELECT 1 FROM judged WHERE faulty)
        THEN (SELECT count(*) FROM source_rows s WHERE s.table_name = t.table_name)
        ELSE (SELECT count(*) FROM judged j WHERE j.table_name = t.table_name) END AS rows_after
FROM tables t
