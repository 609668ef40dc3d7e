-- uses: tables, sources
SELECT table_name, key_column, count(row_id) AS n_rows, min(row_id) AS min_key, max(row_id) AS max_key,
    coalesce(max(row_id) + 1, 1) AS next_key
FROM tables LEFT JOIN source_rows USING (table_name) GROUP BY ALL
