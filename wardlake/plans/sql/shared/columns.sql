columns AS (
    SELECT table_name, unnest(names) AS field_name, generate_subscripts(names, 1)::INTEGER AS ordinal
    FROM (VALUES
        ('patients', ['patient_id', 'first_name', 'last_name', 'date_of_birth', 'gender', 'email', 'phone',
            'registered_at', 'is_active']),
        ('appointments', ['appointment_id', 'patient_id', 'doctor_name', 'department', 'scheduled_at', 'status',
            'notes']),
        ('lab_results', ['result_id', 'patient_id', 'appointment_id', 'test_name', 'result_value', 'unit',
            'reference_min', 'reference_max', 'is_abnormal', 'recorded_at'])
    ) listed(table_name, names)
)
