-- uses: tables, messages
SELECT topic, partition_no, offset_no, msg_time, raw_value, json_type(envelope, '$.op') IS NOT NULL AS has_op
FROM all_messages QUALIFY row_number() OVER (PARTITION BY topic ORDER BY partition_no, offset_no) = 1
