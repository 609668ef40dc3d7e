-- uses: tables, messages, changes
WITH deciding AS (
    SELECT * FROM changes WHERE table_name = 'appointments' AND commit_ms >= epoch_ms(TIMESTAMP '2026-05-01')
    QUALIFY lsn = max(lsn) OVER (PARTITION BY row_id)
)
SELECT *, 'kept' AS action FROM appointments_backup WHERE appointment_id NOT IN (SELECT row_id FROM deciding)
UNION ALL
SELECT appointment_id, patient_id, doctor_name, department, row_time, status, notes,
    if(row_id IN (SELECT appointment_id FROM appointments_backup), 'updated', 'inserted')
FROM deciding WHERE op <> 'd'
