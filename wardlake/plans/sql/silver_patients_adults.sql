-- same as: stream_silver_patients_adults
