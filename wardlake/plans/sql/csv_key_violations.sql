-- uses: tables, deliveries
WITH keyed AS (
    SELECT table_name,
        any_value(cell) FILTER (column_name = key_column) AS key_cell,
        any_value(value) FILTER (column_name = key_column) AS key_value,
        to_json(list(cell ORDER BY column_name) FILTER (column_name <> key_column)) AS variant
    FROM cells GROUP BY table_name, record_no
)
SELECT table_name,
    CASE WHEN key_cell IS NULL THEN 'null_key' WHEN key_value IS NULL THEN 'bad_key' ELSE 'repeated_key' END AS problem,
    coalesce(key_value, key_cell) AS key_text, count(*) AS n_rows, count(DISTINCT variant) AS n_variants
FROM keyed GROUP BY table_name, problem, key_text HAVING problem <> 'repeated_key' OR count(*) > 1
