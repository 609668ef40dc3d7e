-- uses: tables, messages
SELECT topic, decode(msg_key) AS key_text, count(DISTINCT partition_no) AS n_partitions, count(*) AS n_messages,
    max(entered_at) AS last_moved_at
FROM (SELECT *, min(msg_time) OVER (PARTITION BY topic, msg_key, partition_no) AS entered_at FROM messages)
WHERE msg_key IS NOT NULL
GROUP BY topic, msg_key
HAVING n_partitions > 1
