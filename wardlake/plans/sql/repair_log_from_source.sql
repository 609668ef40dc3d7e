-- uses: tables, messages, changes, compared
SELECT table_name, row_id, CASE kind WHEN 'missing_in_log' THEN 'c' WHEN 'different' THEN 'u' ELSE 'd' END AS op
FROM compared WHERE kind <> 'different' OR differing_columns <> ''
