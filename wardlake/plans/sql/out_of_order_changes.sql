-- uses: tables, messages, changes
SELECT table_name, row_id, lsn, op, msg_time AS arrived_at,
    min(msg_time) OVER (PARTITION BY table_name, row_id ORDER BY lsn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        AS overtaken_at
FROM changes QUALIFY overtaken_at < arrived_at
