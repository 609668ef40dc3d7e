-- uses: tables, messages, changes
SELECT tx_id, count(*) FILTER (op = 'c') AS n_creates, count(*) FILTER (op = 'u') AS n_updates,
    count(*) FILTER (op = 'd') AS n_deletes, count(DISTINCT topic) AS n_tables,
    min(lsn) AS first_lsn, max(lsn) AS last_lsn, max(committed_at) AS committed_at,
    min(msg_time) AS first_arrival, max(msg_time) AS last_arrival
FROM changes WHERE op <> 'r' AND tx_id IS NOT NULL GROUP BY tx_id
