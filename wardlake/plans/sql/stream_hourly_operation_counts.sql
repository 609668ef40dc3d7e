-- uses: tables, messages, changes
SELECT table_name, op, date_trunc('hour', committed_at) AS hour_start, count(*) AS n_events,
    count(*) FILTER (msg_time > committed_at + INTERVAL 1 HOUR) AS n_late
FROM change_events GROUP BY ALL
