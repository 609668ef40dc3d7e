-- same as: stream_silver_appointments_completed
