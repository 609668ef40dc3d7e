SELECT department, date_trunc('month', scheduled_at)::DATE AS month_start,
    count(DISTINCT appointment_id) AS n_appointments,
    count(DISTINCT appointment_id) FILTER (status = 'completed') AS n_completed,
    count(DISTINCT appointment_id) FILTER (status = 'scheduled') AS n_scheduled,
    count(DISTINCT appointment_id) FILTER (status = 'cancelled') AS n_cancelled,
    count(DISTINCT appointment_id) FILTER (status = 'no_show') AS n_no_show,
    count(DISTINCT a.patient_id) AS n_patients,
    n_no_show / nullif(n_no_show + n_completed, 0) AS no_show_rate,
    count(result_id) AS n_results, count(*) FILTER (is_abnormal) AS n_abnormal
FROM appointments a LEFT JOIN lab_results USING (appointment_id)
GROUP BY department, month_start
