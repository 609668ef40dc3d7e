SELECT request_id, new_id AS patient_id, first_name, last_name, date_of_birth, gender,
    lower(first_name) || '.' || lower(last_name) || new_id || '@' || mail_domain AS email,
    phone, requested_at AS registered_at, true AS is_active
FROM (
    SELECT *, (SELECT coalesce(max(patient_id), 0) FROM patients) + row_number() OVER (ORDER BY request_id) AS new_id
    FROM (SELECT DISTINCT * FROM insert_requests WHERE target = 'patients')
)
