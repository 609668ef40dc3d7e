-- uses: tables, messages, changes
SELECT table_name, row_id, lsn,
    CASE op WHEN 'u' THEN 'update_without_row' WHEN 'd' THEN 'delete_without_row' ELSE 'create_on_live_row' END
        AS violation,
    lag(op) OVER w AS previous_op, lag(lsn) OVER w AS previous_lsn
FROM changes
WINDOW w AS (PARTITION BY table_name, row_id ORDER BY lsn)
QUALIFY if(coalesce(previous_op, 'd') = 'd', op IN ('u', 'd'), op = 'c')
