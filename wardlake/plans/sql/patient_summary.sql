SELECT patient_id,
    (SELECT count(*) FROM appointments a WHERE a.patient_id = p.patient_id) AS n_appointments,
    (SELECT count(*) FROM appointments a WHERE a.patient_id = p.patient_id AND status = 'completed') AS n_completed,
    (SELECT max(scheduled_at) FROM appointments a WHERE a.patient_id = p.patient_id AND status = 'completed')
        AS last_visit_at,
    (SELECT min(scheduled_at) FROM appointments a
        WHERE a.patient_id = p.patient_id AND status = 'scheduled' AND scheduled_at >= TIMESTAMP '2026-06-01')
        AS next_visit_at,
    (SELECT count(*) FROM lab_results r WHERE r.patient_id = p.patient_id) AS n_results,
    (SELECT count(*) FROM lab_results r WHERE r.patient_id = p.patient_id AND is_abnormal) AS n_abnormal,
    (SELECT first(result_id ORDER BY recorded_at DESC NULLS LAST, result_id DESC) FROM lab_results r
        WHERE r.patient_id = p.patient_id AND is_abnormal) AS last_abnormal_id
FROM patients p
