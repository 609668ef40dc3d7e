-- uses: tables, messages
SELECT table_name, partition_no, offset_no,
    CASE op WHEN 'r' THEN 'READ (snapshot)' WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
        ELSE coalesce(op, '?') END AS op_label,
    shown ->> names[1] AS value_1, shown ->> names[2] AS value_2,
    shown ->> names[3] AS value_3, shown ->> names[4] AS value_4
FROM (
    SELECT *,
        json_extract(envelope, if(len(json_keys(envelope, '$.after')) > 0, '$.after', '$.before')) AS shown,
        CASE table_name WHEN 'patients' THEN ['patient_id', 'first_name', 'last_name', 'is_active']
            WHEN 'appointments' THEN ['appointment_id', 'patient_id', 'department', 'status']
            ELSE ['result_id', 'patient_id', 'test_name', 'is_abnormal'] END AS names
    FROM messages WHERE envelope IS NOT NULL
)
