-- uses: tables, messages, changes
WITH people AS (SELECT * FROM changes WHERE table_name = 'patients'),
results AS (
    SELECT result_id, lsn, patient_id,
        (SELECT max(p.lsn) FROM people p WHERE p.row_id = r.patient_id AND p.lsn <= r.lsn) AS matched_lsn
    FROM changes r WHERE table_name = 'lab_results' AND op <> 'd'
)
SELECT r.result_id, r.lsn, r.patient_id, p.lsn AS patient_lsn, last_name, date_of_birth, gender, is_active
FROM results r LEFT JOIN people p ON p.row_id = r.patient_id AND p.lsn = matched_lsn AND p.op <> 'd'
