-- same as: stream_bronze_appointments
