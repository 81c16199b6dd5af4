"""Streaming and incremental jobs over the readings table."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import dayprofile
from meterflow.plans.sqlparts import READINGS_CTE, with_ctes
from meterflow.session import work_dir
from meterflow.sources.partstore import add_received, read_store
from meterflow.sources.readings import valid_readings
from meterflow.sources.tables import Tables
from meterflow.streaming import outages
from meterflow.streaming import readings as st
from meterflow.streaming import upsert as up


def hourly_stream_rollup(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream readings in arrival order into hourly meter means, late readings included."""
    store = store or work_dir(spark, "stream-hourly")
    st.run_hourly_rollup(spark, os.path.join(data_dir, "readings.parquet"), store)
    return st.current_hourly(spark, store)


def stream_zscore_alerts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Streaming per-meter z-score alerts, revised as late readings change hours."""
    store = store or work_dir(spark, "stream-zscore")
    st.run_hourly_rollup(spark, os.path.join(data_dir, "readings.parquet"), store, zscore_alerts=True)
    return st.current_alerts(spark, store)


def stream_idle_alerts(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    """Streaming alerts for readings that draw power while reported stopped."""
    sink = sink or work_dir(spark, "stream-idle")
    return st.run_idle_alerts(spark, os.path.join(data_dir, "readings.parquet"), sink)


def hourly_series_upsert(spark: SparkSession, data_dir: str, cutoff=None,
                         store: str | None = None) -> DataFrame:
    """Build the stored hourly table from readings received before ``cutoff``, then
    merge the rest in a second run (repeated once to show it is idempotent)."""
    store = store or work_dir(spark, "hourly-store")
    readings = Tables(spark, data_dir).readings
    if cutoff is None:
        lo, hi = readings.agg(F.min("received_at"), F.max("received_at")).first()
        cutoff = lo + (hi - lo) * 2 / 3 if lo is not None else None
    up.merge_increment(readings, store, until=cutoff)
    up.merge_increment(readings, store, until=None)
    up.merge_increment(readings, store, until=None)
    return up.current_table(spark, store)


def refresh_day_summaries(readings: DataFrame, store: str, until: datetime.datetime | None = None) -> bool:
    """Add readings received since the last refresh to the stored summary of their meter and date."""
    return add_received(readings, store, until, dayprofile.SUMMARY_SCHEMA, "CAST(date AS STRING)",
                        lambda new: dayprofile.summarise_days(valid_readings(new)),
                        lambda days: dayprofile.merge_summaries(days).drop("n_merged"))


def profile_refresh(spark: SparkSession, data_dir: str, cutoff: datetime.datetime | None = None,
                    store: str | None = None) -> DataFrame:
    """Monthly power profile of every meter from stored daily summaries.

    The first refresh takes the readings received before ``cutoff`` (by default a week before the
    newest), the second only those that came after; dates without new readings keep their files.
    """
    store = store or work_dir(spark, "day-summaries")
    readings = Tables(spark, data_dir).readings
    if cutoff is None:
        newest = readings.agg(F.max("received_at")).first()[0]
        cutoff = None if newest is None else newest - datetime.timedelta(days=7)
    refresh_day_summaries(readings, store, cutoff)
    refresh_day_summaries(readings, store)
    return dayprofile.monthly_profile(read_store(spark, store, dayprofile.SUMMARY_SCHEMA))


# The exact columns; quantiles of the profile are estimates.
PROFILE_REFRESH_SQL = with_ctes(READINGS_CTE, """
SELECT module, CAST(date_trunc('month', dt) AS DATE) AS month, count(DISTINCT CAST(dt AS DATE)) AS n_days,
  count(*) AS n_rows, count(activePower) AS n_values, avg(activePower) AS mean_kw, stddev_samp(activePower) AS std_kw,
  min(activePower) AS min_kw, max(activePower) AS max_kw
FROM valid GROUP BY 1, 2""")


def stream_outages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Streaming alerts for registered meters that fall silent, corrected by late readings."""
    store = store or work_dir(spark, "stream-outages")
    t = Tables(spark, data_dir)
    outages.run_outage_alerts(spark, t.path("readings"), store, t.equipment)
    return outages.standing_outages(spark, store, t.equipment)


STREAM_OUTAGES_SQL = with_ctes(READINGS_CTE, """
, h AS (SELECT DISTINCT e.site, v.module, date_trunc('hour', v.dt) AS dt FROM valid v JOIN equipment e ON e.module = v.module),
n AS (SELECT *, lead(dt) OVER (PARTITION BY module ORDER BY dt) AS ended_at, max(dt) OVER () AS newest FROM h)
SELECT site, module, dt + INTERVAL 1 HOUR AS started_at, ended_at,
  date_diff('hour', dt, coalesce(ended_at, newest + INTERVAL 1 HOUR)) - 1 AS hours
FROM n WHERE coalesce(ended_at, newest + INTERVAL 1 HOUR) > dt + INTERVAL 1 HOUR""")
