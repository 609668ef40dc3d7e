-- same as: stream_bronze_patients
