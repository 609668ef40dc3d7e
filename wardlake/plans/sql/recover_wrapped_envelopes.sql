-- uses: tables, messages
SELECT table_name, partition_no, offset_no, key::BIGINT AS row_id, (payload -> '$.source.lsn')::BIGINT AS lsn,
    inner_op AS op
FROM (
    SELECT *, envelope -> '$.payload' AS payload, payload ->> '$.op' AS inner_op,
        json_extract(payload, if(inner_op = 'd', '$.before.', '$.after.') || key_column) AS key
    FROM messages JOIN tables USING (table_name)
    WHERE op IS NULL
)
WHERE inner_op IN ('r', 'c', 'u', 'd') AND json_type(key) LIKE '%BIGINT'
    AND json_type(payload, '$.source.lsn') LIKE '%BIGINT' AND json_type(payload, '$.source.ts_ms') LIKE '%BIGINT'
