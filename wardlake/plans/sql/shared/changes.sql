positioned AS (
    SELECT *,
        envelope -> '$.source' AS origin,
        if(json_type(origin, '$.lsn') LIKE '%BIGINT', TRY_CAST(origin ->> '$.lsn' AS BIGINT), NULL) AS lsn,
        if(json_type(origin, '$.ts_ms') LIKE '%BIGINT', TRY_CAST(origin ->> '$.ts_ms' AS BIGINT), NULL) AS commit_ms,
        if(json_type(origin, '$.txId') LIKE '%BIGINT', TRY_CAST(origin ->> '$.txId' AS BIGINT), NULL) AS tx_id
    FROM decoded
    WHERE op IN ('r', 'c', 'u', 'd') AND side = if(op = 'd', 'before', 'after')
),
change_events AS (
    SELECT *,
        CASE WHEN commit_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(commit_ms) END AS committed_at
    FROM positioned
    WHERE row_id IS NOT NULL AND lsn IS NOT NULL AND commit_ms IS NOT NULL
),
changes AS (
    SELECT * FROM change_events
    QUALIFY row_number() OVER (PARTITION BY topic, row_id, lsn ORDER BY msg_time, partition_no, offset_no) = 1
),
last_changes AS (
    SELECT * FROM changes QUALIFY lsn = max(lsn) OVER (PARTITION BY topic, row_id)
)
