-- uses: tables, messages, changes
SELECT patient_id, first_name, last_name, floor((DATE '2026-06-01' - date_of_birth) / 365)::BIGINT AS age,
    gender, is_active, date_of_birth + 6570 AS adult_since
FROM last_changes
WHERE table_name = 'patients' AND op <> 'd' AND adult_since > committed_at::DATE AND adult_since <= DATE '2026-06-01'
