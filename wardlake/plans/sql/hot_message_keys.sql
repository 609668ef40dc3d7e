-- uses: tables, messages
SELECT topic, decode(msg_key) AS key_text, count(*) AS count_estimate,
    (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_messages
FROM messages WHERE msg_key IS NOT NULL GROUP BY topic, msg_key
QUALIFY 100 * count_estimate > topic_messages
