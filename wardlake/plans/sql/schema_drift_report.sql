-- uses: tables, messages, columns, fields
WITH findings AS (
    SELECT table_name, field_name, msg_time, 'unknown_field' AS problem FROM unknown_fields
    UNION ALL
    SELECT table_name, field_name, msg_time,
        CASE WHEN json_type(image, '$.' || field_name) IS NULL THEN 'missing_field'
            WHEN NOT list_contains(
                CASE WHEN regexp_matches(field_name, '_(id|at|birth)$') THEN ['NULL', 'BIGINT', 'UBIGINT']
                    WHEN regexp_matches(field_name, '_(value|min|max)$') THEN ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE']
                    WHEN starts_with(field_name, 'is_') THEN ['NULL', 'BOOLEAN']
                    ELSE ['NULL', 'VARCHAR'] END,
                json_type(image, '$.' || field_name)) THEN 'wrong_type' END
    FROM bronze JOIN columns USING (table_name)
)
SELECT table_name, field_name, problem, count(*) AS n_messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM findings WHERE problem IS NOT NULL GROUP BY ALL
