-- uses: tables, messages, changes
SELECT table_name, row_id, if(op = 'd', 'deleted', 'no_longer_qualifies') AS reason, n_silver_rows,
    lsn AS last_lsn, committed_at AS last_committed_at
FROM last_changes
JOIN (SELECT table_name, row_id, count(*) AS n_silver_rows FROM silver GROUP BY ALL) USING (table_name, row_id)
WHERE op = 'd' OR meets_rule IS NOT TRUE
