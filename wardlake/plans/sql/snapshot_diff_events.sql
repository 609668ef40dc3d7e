SELECT CASE WHEN o.appointment_id IS NULL THEN 'c' WHEN n.appointment_id IS NULL THEN 'd' ELSE 'u' END AS op,
    CASE WHEN op = 'u' THEN concat_ws(',',
        if(o.patient_id IS DISTINCT FROM n.patient_id, 'patient_id', NULL),
        if(o.doctor_name IS DISTINCT FROM n.doctor_name, 'doctor_name', NULL),
        if(o.department IS DISTINCT FROM n.department, 'department', NULL),
        if(o.scheduled_at IS DISTINCT FROM n.scheduled_at, 'scheduled_at', NULL),
        if(o.status IS DISTINCT FROM n.status, 'status', NULL),
        if(o.notes IS DISTINCT FROM n.notes, 'notes', NULL)) END AS changed_columns,
    coalesce(n.appointment_id, o.appointment_id) AS appointment_id, n.patient_id, n.doctor_name, n.department,
    epoch_us(n.scheduled_at) AS scheduled_at, n.status, n.notes
FROM appointments_backup o FULL JOIN appointments n ON o.appointment_id = n.appointment_id
WHERE changed_columns IS DISTINCT FROM ''
