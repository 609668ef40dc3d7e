-- uses: tables
SELECT topic, table_name IS NOT NULL AS followed, count(offset_no) = 0 AS missing, count(offset_no) AS n_messages,
    count(DISTINCT partition_no) AS n_partitions, min(msg_time) AS first_time, max(msg_time) AS last_time
FROM change_log FULL JOIN (SELECT 'hospital.public.' || table_name AS topic, table_name FROM tables) USING (topic)
GROUP BY ALL
