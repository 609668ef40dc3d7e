-- uses: tables, sources
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (row_id IS NULL), 0)::BIGINT AS null_keys,
    count(row_id) FILTER (n > 1) AS repeated_keys,
    null_keys = 0 AND repeated_keys = 0 AS passed
FROM tables LEFT JOIN (SELECT table_name, row_id, count(*) AS n FROM source_rows GROUP BY ALL) USING (table_name)
GROUP BY table_name
