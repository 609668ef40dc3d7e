"""Jobs that apply the operators and streams to the hospital tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per input,
and returns a DataFrame. Jobs that write data also accept an ``output`` directory; if it is omitted,
they use a temporary directory that is removed when the application exits.
"""
