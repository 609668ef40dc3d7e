-- uses: tables, messages, changes
SELECT table_name, original.msg_time::DATE AS arrival_day,
    count(DISTINCT (row_id, lsn)) AS n_changes,
    count(DISTINCT (row_id, lsn)) FILTER (copy_no > 1) AS n_redelivered,
    count(*) FILTER (copy_no > 1) AS n_extra_copies,
    max(date_diff('microsecond', original.msg_time, copies.msg_time) / 3.6e9) FILTER (copy_no > 1) AS max_delay_hours
FROM changes original
JOIN (
    SELECT *, row_number() OVER (PARTITION BY topic, row_id, lsn ORDER BY msg_time) AS copy_no FROM change_events
) copies USING (table_name, row_id, lsn)
GROUP BY ALL
