-- uses: tables, messages
SELECT 'hospital.public.' || table_name AS topic, count(offset_no) AS n_messages,
    count(offset_no) - count(msg_value) AS n_tombstones,
    count(msg_value) - count(envelope) AS n_malformed,
    count(envelope) - count(json_type(envelope, '$.op')) AS n_without_op,
    count(*) FILTER (op = 'r') AS n_read, count(*) FILTER (op = 'c') AS n_create,
    count(*) FILTER (op = 'u') AS n_update, count(*) FILTER (op = 'd') AS n_delete,
    count(json_type(envelope, '$.op')) - n_read - n_create - n_update - n_delete AS n_other_op,
    count(json_type(envelope, '$.op')) > 0 AND n_malformed = 0 AND n_without_op = 0 AS passed
FROM tables LEFT JOIN messages USING (table_name) GROUP BY table_name
