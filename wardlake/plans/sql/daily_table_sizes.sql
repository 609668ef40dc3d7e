-- uses: tables, messages, changes
SELECT table_name, committed_at::DATE AS commit_day,
    count(*) FILTER (growth = 1) AS n_added, count(*) FILTER (growth = -1) AS n_removed,
    (sum(sum(growth)) OVER (PARTITION BY table_name ORDER BY commit_day NULLS FIRST))::BIGINT AS n_rows
FROM (
    SELECT *, (op <> 'd')::INTEGER - (lag(op, 1, 'd') OVER (PARTITION BY topic, row_id ORDER BY lsn) <> 'd')::INTEGER
        AS growth
    FROM changes
)
GROUP BY table_name, commit_day
