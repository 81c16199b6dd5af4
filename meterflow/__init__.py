"""meterflow: hourly power analytics for factory energy meters on Apache Spark.

Raw meter readings are validated, rolled up to hourly series per meter and per
site, profiled, turned into forecasting features, scored for anomalies and
forecast with boosted trees.  Every operator is a function from DataFrame to
DataFrame built on Spark SQL and Arrow-backed Python functions, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
