-- uses: tables, messages, sources, checks
SELECT 'row_count' AS check_name, table_name, n_rows AS observed, initial_rows::BIGINT AS expected,
    n_rows = initial_rows AS passed
FROM measured
UNION ALL SELECT 'null_keys', table_name, n_null_keys, 0, n_null_keys = 0 FROM measured
UNION ALL SELECT 'topic_messages', table_name, n_messages, NULL, coalesce(first_has_op, false) FROM measured
UNION ALL SELECT 'silver_table', table_name, n_silver, NULL, n_silver > 0 FROM measured
