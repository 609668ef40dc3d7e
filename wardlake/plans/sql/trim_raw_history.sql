-- uses: tables, messages, changes
SELECT table_name, row_id, lsn, op, partition_no, offset_no, raw_value
FROM (SELECT *, commit_ms >= epoch_ms(TIMESTAMP '2026-05-01') AS is_recent FROM changes)
QUALIFY is_recent OR (op <> 'd' AND lsn = max(lsn) OVER (PARTITION BY table_name, row_id, is_recent))
