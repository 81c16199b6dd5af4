"""Incremental upkeep of the stored hourly meter table.

Each run takes the readings received since the previous run (by ``received_at``), aggregates them to
sums and counts per meter and hour, and merges them into the months that they fall into; other months
keep their files.  Means are kept as sum and count, so late readings merge exactly.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import hour_start
from meterflow.sources.partstore import add_received, read_store
from meterflow.sources.readings import valid_readings

HOURS_SCHEMA = "module string, dt timestamp_ntz, pow_sum double, pow_n long"


def _sums(readings: DataFrame) -> DataFrame:
    return (valid_readings(readings).groupBy("module", hour_start("dt").alias("dt"))
            .agg(F.sum("activePower").alias("pow_sum"), F.count("activePower").alias("pow_n")))


def _merged(hours: DataFrame) -> DataFrame:
    return hours.groupBy("module", "dt").agg(F.sum("pow_sum").alias("pow_sum"), F.sum("pow_n").alias("pow_n"))


def merge_increment(readings: DataFrame, store: str, until: datetime.datetime | None) -> bool:
    """Merge readings received before ``until``; when None, all that are there at the start.

    Returns False when nothing is left to merge.
    """
    return add_received(readings, store, until, HOURS_SCHEMA, "date_format(dt, 'yyyy-MM')", _sums, _merged)


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored hourly series as of the last finished run."""
    hours = read_store(spark, store, HOURS_SCHEMA)
    return hours.select("module", "dt", F.try_divide(F.col("pow_sum"), F.col("pow_n")).alias("hourly_pow"))
