-- uses: tables, messages, changes, compared
SELECT * FROM compared WHERE kind <> 'different' OR differing_columns <> ''
