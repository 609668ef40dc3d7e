-- uses: tables, deliveries
SELECT table_name, outcome, count(record_no) AS n_rows
FROM (
    SELECT table_name, record_no,
        coalesce(rejection, if(record_no IN (SELECT record_no FROM loaded), 'loaded', 'orphan')) AS outcome
    FROM screened
    UNION ALL
    SELECT table_name, NULL, unnest(['null_key', 'bad_cell', 'key_conflict', 'repeat', 'orphan', 'loaded']) FROM tables
)
GROUP BY ALL
