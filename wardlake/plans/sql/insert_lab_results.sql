SELECT request_id,
    (SELECT coalesce(max(result_id), 0) FROM lab_results) + row_number() OVER (ORDER BY request_id) AS result_id,
    a.patient_id, appointment_id, test_name, rounded AS result_value, unit, reference_min, reference_max,
    if(isnan(rounded), NULL, rounded NOT BETWEEN reference_min AND reference_max) AS is_abnormal,
    requested_at AS recorded_at
FROM (
    SELECT DISTINCT *,
        coalesce(round(TRY_CAST(result_value::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, result_value) AS rounded
    FROM insert_requests WHERE target = 'lab_results'
)
JOIN appointments a USING (appointment_id)
JOIN lab_tests USING (test_name)
