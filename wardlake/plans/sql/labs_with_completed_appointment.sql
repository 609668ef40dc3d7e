SELECT result_id, test_name, appointment_id, a.patient_id, doctor_name, department, scheduled_at,
    r.patient_id = a.patient_id AS same_patient,
    (epoch_us(recorded_at) - epoch_us(scheduled_at)) / 3600000000 AS hours_after,
    hours_after BETWEEN 1 AND 48 AS in_window
FROM lab_results r JOIN appointments a USING (appointment_id)
WHERE status = 'completed'
