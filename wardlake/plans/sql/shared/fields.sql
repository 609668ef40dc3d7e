unknown_fields AS (
    SELECT *
    FROM (SELECT table_name, msg_time, image, unnest(json_keys(image)) AS field_name FROM bronze)
    ANTI JOIN columns USING (table_name, field_name)
)
