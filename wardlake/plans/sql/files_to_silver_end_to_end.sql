-- uses: tables, deliveries
SELECT table_name,
    (SELECT count(*) FROM records r WHERE r.table_name = t.table_name) AS csv_rows,
    count(record_no) AS loaded_rows, count(record_no) AS messages, count(record_no) AS bronze_rows,
    count(*) FILTER (
        fields['date_of_birth'] <= '2008-06-05' OR fields['status'] = 'completed' OR fields['is_abnormal'] = 'True'
    ) AS silver_rows
FROM tables t LEFT JOIN loaded USING (table_name)
GROUP BY table_name
