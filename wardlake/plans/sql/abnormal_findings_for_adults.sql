SELECT result_id, r.patient_id, floor((DATE '2026-06-01' - date_of_birth) / 365)::BIGINT AS age, gender,
    r.appointment_id, department, doctor_name, test_name, result_value, unit
FROM lab_results r
JOIN patients p ON p.patient_id = r.patient_id
JOIN appointments a ON a.appointment_id = r.appointment_id
WHERE is_abnormal AND status = 'completed' AND age >= 18
