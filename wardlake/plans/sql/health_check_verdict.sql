-- uses: tables, messages, sources, checks
WITH per_table AS (
    SELECT 'row_counts' AS check_name, 1 AS check_no, table_name, place, n_rows = initial_rows AS ok FROM measured
    UNION ALL SELECT 'topics_present', 2, table_name, place, n_messages > 0 FROM measured
    UNION ALL SELECT 'silver_layer', 3, table_name, place, n_silver > 0 FROM measured
),
outcomes AS (
    SELECT check_name, table_name AS subject, place, ok FROM per_table
    UNION ALL SELECT 'overall', check_name, check_no, bool_and(ok) FROM per_table GROUP BY ALL
)
SELECT check_name, bool_and(ok) AS passed, count_if(ok)::INTEGER AS n_passed, count(*)::INTEGER AS n_total,
    coalesce(string_agg(subject, ',' ORDER BY place) FILTER (NOT ok), '') AS failing
FROM outcomes GROUP BY check_name
