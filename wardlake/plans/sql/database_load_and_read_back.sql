SELECT *,
    EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = a.patient_id) AS patient_found,
    (SELECT count(*) FROM lab_results r WHERE r.appointment_id = a.appointment_id) AS n_results
FROM appointments a
