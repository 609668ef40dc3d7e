-- uses: tables, sources, updates
SELECT table_name, count(row_id) AS snapshot_messages,
    count(*) FILTER (old_value IS DISTINCT FROM new_value) AS update_messages,
    snapshot_messages + update_messages AS bronze_rows,
    count(*) FILTER (meets_rule) AS silver_before,
    silver_before + count(*) FILTER (
        old_value IS DISTINCT FROM new_value
        AND if(table_name = 'patients', meets_rule, new_value IN ('completed', 'true'))
    ) AS silver_after
FROM tables LEFT JOIN source_rows USING (table_name) LEFT JOIN updates USING (table_name, row_id)
GROUP BY table_name
