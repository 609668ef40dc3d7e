SELECT *,
    CASE WHEN isfinite(result_value) AND isfinite(reference_min) AND isfinite(reference_max)
        AND reference_max > reference_min
        THEN (result_value - reference_min) / (reference_max - reference_min) END AS range_position
FROM (
    SELECT result_id, r.test_name, result_value, t.test_name IS NOT NULL AS in_catalog,
        coalesce(r.unit, t.unit) AS unit,
        coalesce(r.reference_min, t.reference_min) AS reference_min,
        coalesce(r.reference_max, t.reference_max) AS reference_max,
        (r.unit <> t.unit OR r.reference_min <> t.reference_min OR r.reference_max <> t.reference_max) IS TRUE
            AS differs_from_catalog
    FROM lab_results r LEFT JOIN lab_tests t ON r.test_name = t.test_name
)
