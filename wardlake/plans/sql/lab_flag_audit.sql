SELECT result_id, test_name, is_abnormal AS stored_flag,
    CASE WHEN NOT (isnan(result_value) OR isnan(reference_min) OR isnan(reference_max))
        THEN result_value < reference_min OR result_value > reference_max END AS range_flag,
    CASE WHEN range_flag IS NULL THEN 'undecidable' WHEN stored_flag IS NULL THEN 'unflagged'
        WHEN stored_flag = range_flag THEN 'agrees' WHEN stored_flag THEN 'false_alarm' ELSE 'missed' END AS verdict
FROM lab_results
