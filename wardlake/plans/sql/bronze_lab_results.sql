-- same as: stream_bronze_lab_results
