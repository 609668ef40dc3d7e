-- uses: tables, columns, deliveries
SELECT c.table_name, field_name AS column_name, ordinal,
    CASE WHEN field_name = 'date_of_birth' THEN 'DATE'
        WHEN ends_with(field_name, '_at') THEN 'TIMESTAMP'
        WHEN starts_with(field_name, 'is_') THEN 'BOOLEAN'
        WHEN count(cell) = 0 THEN 'TEXT'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}'))
            THEN if(count(TRY_CAST(cell AS INTEGER)) = count(cell), 'INTEGER', 'BIGINT')
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'FLOAT'
        ELSE 'TEXT' END AS resolved_type,
    count(record_no) - count(cell) AS missing_cells,
    if(resolved_type IN ('DATE', 'TIMESTAMP', 'BOOLEAN'), count(cell) - count(value), 0) AS misfit_cells
FROM columns c LEFT JOIN cells d ON d.table_name = c.table_name AND d.column_name = field_name
GROUP BY c.table_name, field_name, ordinal
