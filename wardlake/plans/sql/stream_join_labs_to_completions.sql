-- uses: tables, messages
SELECT l.partition_no AS lab_partition, l.offset_no AS lab_offset, v.partition_no AS visit_partition,
    v.offset_no AS visit_offset, appointment_id, l.result_id, l.test_name, v.department,
    l.msg_time AS lab_time, v.msg_time AS visit_time
FROM bronze l JOIN silver v USING (appointment_id)
WHERE l.table_name = 'lab_results' AND l.op = 'c' AND v.table_name = 'appointments'
    AND l.msg_time BETWEEN v.msg_time - INTERVAL 48 HOUR AND v.msg_time + INTERVAL 48 HOUR
