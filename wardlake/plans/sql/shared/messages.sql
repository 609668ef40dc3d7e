all_messages AS (
    SELECT *,
        decode(msg_value) AS raw_value,
        CASE WHEN json_valid(raw_value) THEN if(json_type(raw_value) = 'OBJECT', raw_value::JSON, NULL) END AS envelope
    FROM change_log
),
messages AS (
    SELECT all_messages.*, table_name, envelope ->> '$.op' AS op
    FROM all_messages JOIN tables ON topic = 'hospital.public.' || table_name
),
sides AS (
    SELECT *, 'after' AS side, envelope -> '$.after' AS image FROM messages
    UNION ALL
    SELECT *, 'before', envelope -> '$.before' FROM messages
),
images AS (
    SELECT *,
        if(json_type(image, '$.patient_id') LIKE '%BIGINT', TRY_CAST(image ->> '$.patient_id' AS BIGINT), NULL)
            AS patient_id,
        if(json_type(image, '$.appointment_id') LIKE '%BIGINT', TRY_CAST(image ->> '$.appointment_id' AS BIGINT), NULL)
            AS appointment_id,
        if(json_type(image, '$.result_id') LIKE '%BIGINT', TRY_CAST(image ->> '$.result_id' AS BIGINT), NULL)
            AS result_id,
        if(json_type(image, '$.date_of_birth') LIKE '%BIGINT', TRY_CAST(image ->> '$.date_of_birth' AS INTEGER), NULL)
            AS birth_days,
        CASE table_name WHEN 'patients' THEN '$.registered_at' WHEN 'appointments' THEN '$.scheduled_at'
            ELSE '$.recorded_at' END AS time_path,
        if(json_type(image, time_path) LIKE '%BIGINT', TRY_CAST(image ->> time_path AS BIGINT), NULL) AS time_micros,
        TRY_CAST((image -> '$.result_value')::VARCHAR AS DOUBLE) AS result_value,
        TRY_CAST((image -> '$.reference_min')::VARCHAR AS DOUBLE) AS reference_min,
        TRY_CAST((image -> '$.reference_max')::VARCHAR AS DOUBLE) AS reference_max,
        if(json_type(image, '$.is_active') = 'BOOLEAN', (image ->> '$.is_active') = 'true', NULL) AS is_active,
        if(json_type(image, '$.is_abnormal') = 'BOOLEAN', (image ->> '$.is_abnormal') = 'true', NULL) AS is_abnormal,
        image ->> '$.first_name' AS first_name,
        image ->> '$.last_name' AS last_name,
        image ->> '$.gender' AS gender,
        image ->> '$.email' AS email,
        image ->> '$.phone' AS phone,
        image ->> '$.doctor_name' AS doctor_name,
        image ->> '$.department' AS department,
        image ->> '$.status' AS status,
        image ->> '$.notes' AS notes,
        image ->> '$.test_name' AS test_name,
        image ->> '$.unit' AS unit
    FROM sides
    WHERE json_type(image) = 'OBJECT'
),
decoded AS (
    SELECT *,
        CASE table_name WHEN 'patients' THEN patient_id WHEN 'appointments' THEN appointment_id
            ELSE result_id END AS row_id,
        CASE table_name WHEN 'patients' THEN birth_days <= DATE '2008-06-05' - DATE '1970-01-01'
            WHEN 'appointments' THEN status = 'completed' ELSE is_abnormal END AS meets_rule,
        CASE WHEN birth_days BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + birth_days END AS date_of_birth,
        CASE WHEN time_micros BETWEEN -62135596800000000 AND 253402300799999999
            THEN make_timestamp(time_micros) END AS row_time
    FROM images
),
bronze AS (SELECT * FROM decoded WHERE side = 'after'),
silver AS (SELECT * FROM bronze WHERE meets_rule)
