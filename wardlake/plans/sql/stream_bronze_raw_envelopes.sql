-- uses: tables, messages
SELECT topic, partition_no, offset_no, msg_time, op, decode(msg_key) AS raw_key, raw_value FROM messages
