tables(table_name, key_column, place, initial_rows) AS (
    VALUES ('patients', 'patient_id', 1, 100),
           ('appointments', 'appointment_id', 2, 500),
           ('lab_results', 'result_id', 3, 200)
)
