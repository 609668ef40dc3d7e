SELECT count(*) AS n_patients,
    count(*) FILTER (date_of_birth <= DATE '2008-06-05') AS n_adults,
    count(*) FILTER (date_of_birth > DATE '2008-06-05') AS n_minors,
    count(*) FILTER (date_of_birth IS NULL) AS n_unknown_age,
    (SELECT count(*) FROM appointments) AS n_appointments,
    (SELECT count(*) FROM lab_results) AS n_results,
    (SELECT count(*) FROM lab_results WHERE is_abnormal) AS n_abnormal,
    (SELECT 100 * count(*) FILTER (is_abnormal) / nullif(count(*), 0) FROM lab_results) AS abnormal_pct
FROM patients
