-- uses: tables, messages, changes
SELECT table_name, row_id, lsn, op, committed_at FROM changes
