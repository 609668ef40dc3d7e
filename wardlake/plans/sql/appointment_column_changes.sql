-- uses: tables, messages, changes
WITH steps AS (
    SELECT *, [patient_id::VARCHAR, doctor_name, department, time_micros::VARCHAR, status, notes] AS new_values,
        lag(new_values) OVER w AS old_values
    FROM changes WHERE table_name = 'appointments'
    WINDOW w AS (PARTITION BY row_id ORDER BY lsn)
    QUALIFY op <> 'd' AND lag(op) OVER w <> 'd'
)
SELECT * FROM (
    SELECT appointment_id, lsn,
        unnest(['patient_id', 'doctor_name', 'department', 'scheduled_at', 'status', 'notes']) AS column_name,
        committed_at, unnest(old_values) AS old_value, unnest(new_values) AS new_value
    FROM steps
)
WHERE old_value IS DISTINCT FROM new_value
