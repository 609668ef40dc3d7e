-- uses: tables, messages, changes
WITH turning_points AS (
    SELECT *, to_json((first_name, last_name, date_of_birth, gender, email, phone, row_time, is_active)) AS state
    FROM changes WHERE table_name = 'patients'
    WINDOW w AS (PARTITION BY row_id ORDER BY lsn)
    QUALIFY op = 'd' OR coalesce(lag(op) OVER w, 'd') = 'd' OR state::VARCHAR <> (lag(state) OVER w)::VARCHAR
)
SELECT patient_id, first_name, last_name, date_of_birth, gender, email, phone, row_time AS registered_at, is_active,
    count(*) FILTER (op <> 'd') OVER w AS version_no, lsn AS from_lsn, committed_at AS valid_from,
    lead(committed_at) OVER w AS valid_to, lead(lsn) OVER w IS NULL AS is_current
FROM turning_points
WINDOW w AS (PARTITION BY row_id ORDER BY lsn)
QUALIFY op <> 'd'
