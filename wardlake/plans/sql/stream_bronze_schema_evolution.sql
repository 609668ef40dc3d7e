-- uses: tables, messages, columns, fields
SELECT table_name, field_name AS column_name, count(image ->> field_name) AS n_filled,
    (SELECT count(*) FROM bronze b WHERE b.table_name = u.table_name) AS n_rows
FROM unknown_fields u GROUP BY table_name, field_name
