-- uses: tables, messages
SELECT partition_no, offset_no, result_id, s.patient_id, s.appointment_id, test_name, result_value,
    p.last_name, p.phone, a.doctor_name, a.department
FROM silver s
LEFT JOIN patients p ON p.patient_id = s.patient_id
LEFT JOIN appointments a ON a.appointment_id = s.appointment_id
WHERE table_name = 'lab_results'
