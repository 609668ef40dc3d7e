-- uses: tables, messages, changes
SELECT appointment_id, patient_id, doctor_name, department, row_time AS scheduled_at, status, notes, lsn, committed_at
FROM changes WHERE table_name = 'appointments' AND commit_ms <= epoch_ms(TIMESTAMP '2026-04-01')
QUALIFY lsn = max(lsn) OVER (PARTITION BY row_id) AND op <> 'd'
