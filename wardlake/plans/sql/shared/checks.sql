measured AS (
    SELECT *,
        (SELECT count(*) FROM source_rows s WHERE s.table_name = t.table_name) AS n_rows,
        (SELECT count(*) FROM source_rows s WHERE s.table_name = t.table_name AND row_id IS NULL) AS n_null_keys,
        (SELECT count(*) FROM messages m WHERE m.table_name = t.table_name) AS n_messages,
        (SELECT first(json_type(envelope, '$.op') IS NOT NULL ORDER BY partition_no, offset_no)
            FROM messages m WHERE m.table_name = t.table_name) AS first_has_op,
        (SELECT count(*) FROM silver s WHERE s.table_name = t.table_name) AS n_silver
    FROM tables t
)
