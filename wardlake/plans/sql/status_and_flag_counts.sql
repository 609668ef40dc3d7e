-- uses: tables, sources
SELECT table_name, ['is_active', 'status', 'is_abnormal'][place] AS column_name, marker AS group_value,
    count(*) AS n_rows
FROM source_rows JOIN tables USING (table_name) GROUP BY ALL
