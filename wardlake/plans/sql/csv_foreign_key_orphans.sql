-- uses: tables, deliveries
SELECT table_name AS child_table, column_name AS fk_column, value::BIGINT AS missing_id, count(*) AS n_rows
FROM (SELECT * FROM cells WHERE form = 'ID' AND column_name <> key_column AND value IS NOT NULL)
ANTI JOIN (SELECT column_name, value FROM cells WHERE column_name = key_column) USING (column_name, value)
GROUP BY ALL
