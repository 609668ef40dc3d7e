-- uses: tables, messages, changes
WITH live AS (SELECT * FROM changes WHERE op <> 'd'),
links AS (
    SELECT table_name, row_id, lsn, 'patient_id' AS fk_column, patient_id AS parent_id, msg_time AS arrived_at
    FROM live WHERE table_name <> 'patients'
    UNION ALL
    SELECT table_name, row_id, lsn, 'appointment_id', appointment_id, msg_time
    FROM live WHERE table_name = 'lab_results'
),
parents AS (
    SELECT key_column AS fk_column, row_id AS parent_id, min(msg_time) AS parent_arrived_at
    FROM live JOIN tables USING (table_name) GROUP BY ALL
)
SELECT links.*, parent_arrived_at
FROM links LEFT JOIN parents USING (fk_column, parent_id)
WHERE parent_id IS NOT NULL AND (parent_arrived_at IS NULL OR parent_arrived_at > arrived_at)
