-- uses: tables, messages
WITH marked AS (
    SELECT topic, msg_key, msg_time,
        lag(msg_time) OVER (PARTITION BY topic, msg_key ORDER BY msg_time) AS time_before,
        coalesce(msg_time > time_before + INTERVAL 30 MINUTE, true) AS is_start
    FROM messages WHERE msg_key IS NOT NULL
),
numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY topic, msg_key ORDER BY msg_time) AS burst_no FROM marked
)
SELECT topic, decode(msg_key) AS key_text, min(msg_time) AS first_time, max(msg_time) AS last_time,
    count(*) AS n_messages
FROM numbered GROUP BY topic, msg_key, burst_no HAVING count(*) >= 3
