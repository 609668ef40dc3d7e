-- uses: tables, messages, changes
SELECT table_name, row_id, count(*) AS n_updates, count(*) FILTER (is_idle) AS n_idle,
    arg_max_null(committed_at, commit_ms) FILTER (is_idle) AS last_idle_at
FROM (
    SELECT *, state = lag(state) OVER (PARTITION BY topic, row_id ORDER BY lsn) AS is_idle
    FROM (
        SELECT *, CASE
            WHEN op = 'd' THEN NULL
            WHEN table_name = 'patients'
                THEN json_array(first_name, last_name, date_of_birth, gender, email, phone, row_time, is_active)
            WHEN table_name = 'appointments'
                THEN json_array(patient_id, doctor_name, department, row_time, status, notes)
            ELSE json_array(patient_id, appointment_id, test_name, result_value, unit, reference_min, reference_max,
                is_abnormal, row_time)
        END AS state
        FROM changes
    )
)
WHERE op = 'u'
GROUP BY ALL
HAVING n_idle > 0
