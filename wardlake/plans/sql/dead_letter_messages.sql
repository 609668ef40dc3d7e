-- uses: tables, messages, changes
SELECT topic, partition_no, offset_no, m.msg_time,
    CASE WHEN m.envelope IS NULL THEN 'malformed'
        WHEN m.op IS NULL THEN 'no_op'
        WHEN m.op NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op'
        WHEN row_id IS NULL THEN 'no_row_id'
        WHEN lsn IS NULL OR commit_ms IS NULL THEN 'no_position' END AS reason,
    m.raw_value
FROM messages m LEFT JOIN positioned USING (topic, partition_no, offset_no)
WHERE m.msg_value IS NOT NULL AND reason IS NOT NULL
