WITH RECURSIVE links AS (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM patients a JOIN patients b ON lower(trim(a.email, ' ')) = lower(trim(b.email, ' '))
    WHERE trim(a.email, ' ') <> ''
    UNION
    SELECT a.patient_id, b.patient_id
    FROM patients a JOIN patients b USING (date_of_birth, phone)
    WHERE phone NOT IN ('', '000 000 000')
),
reached(patient_id, other) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT patient_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT patient_id, min(other) AS master_id, count(*) AS cluster_size FROM reached GROUP BY patient_id
