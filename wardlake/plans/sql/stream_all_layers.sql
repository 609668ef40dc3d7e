-- uses: tables, messages
SELECT 'bronze' AS layer, table_name, 'bronze_' || table_name AS stream_name, count(topic) AS n_rows,
    count(DISTINCT row_id) AS n_ids, count(topic) - count(row_id) AS n_null_ids
FROM tables LEFT JOIN bronze USING (table_name) GROUP BY ALL
UNION ALL
SELECT 'silver', table_name, ['patients_adults', 'appointments_completed', 'lab_results_abnormal'][place],
    count(topic), count(DISTINCT row_id), count(topic) - count(row_id)
FROM tables LEFT JOIN silver USING (table_name) GROUP BY ALL
