SELECT topic, partition_no, offset_no + 1 AS first_missing, lead(offset_no) OVER w - 1 AS last_missing,
    lead(offset_no) OVER w - offset_no - 1 AS n_missing, msg_time AS time_before, lead(msg_time) OVER w AS time_after
FROM change_log
WINDOW w AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY n_missing > 0
