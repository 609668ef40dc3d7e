-- uses: tables, messages, changes
SELECT department, status, count(*) AS n_appointments
FROM last_changes WHERE table_name = 'appointments' AND op <> 'd' GROUP BY ALL
