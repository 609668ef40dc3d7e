-- uses: tables, messages, changes
WITH runs AS (
    SELECT row_id, lsn, status, commit_ms FROM changes WHERE table_name = 'appointments' AND op <> 'd'
    WINDOW w AS (PARTITION BY row_id ORDER BY lsn)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
),
moves AS (
    SELECT row_id, status AS from_status, lead(status) OVER v AS to_status,
        lead(commit_ms) OVER v - commit_ms AS wait_ms
    FROM runs
    WINDOW v AS (PARTITION BY row_id ORDER BY lsn)
)
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT row_id) AS n_appointments,
    avg(wait_ms) / 3600000 AS mean_wait_hours, max(wait_ms) / 3600000 AS max_wait_hours
FROM moves WHERE wait_ms IS NOT NULL GROUP BY ALL
