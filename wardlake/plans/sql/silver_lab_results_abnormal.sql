-- same as: stream_silver_lab_results_abnormal
