"""Jobs: each reads a folder of input tables and returns one result table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``readings.parquet``, ``equipment.parquet`` and ``horizon.parquet``.  Jobs
that can be stated in plain SQL carry that SQL beside them as a constant,
so tests can check the Spark plan against an independent engine.
"""
