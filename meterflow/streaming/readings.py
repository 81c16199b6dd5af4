"""Streaming rollups and alerts over readings in arrival order.

Readings arrive as files in a landing folder.  The hourly rollup keeps, per
meter and hour, the sum and count of non-null power in Spark's state store
with no watermark, so a reading that arrives days late still updates its
hour; the state holds one entry per meter-hour, the size of the hourly
series itself.  Each micro-batch's changed hours are written by
``foreachBatch`` into a new folder tagged with the batch id and an attempt
id; a batch replayed after a restart from the checkpoint writes a second
attempt, and readers keep only the newest attempt of each batch, so nothing
is doubled and nothing is deleted.  The current table keeps, per meter and
hour, the row of the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions import hour_start
from meterflow.session import is_file
from meterflow.sources.versions import new_version_id
from meterflow.operators.zscore import rolling_zscore
from meterflow.sources.readings import (
    READING_SCHEMA,
    conform_readings,
    drawing_while_stopped,
    is_valid,
    with_dt,
)

KEYS = ["module", "dt"]


def readings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    nan_as_null: bool = True) -> DataFrame:
    """Conformed readings as a stream from a landing folder (or a single Parquet file)."""
    source = path
    if is_file(spark, path):
        # A file source needs a folder or a pattern: match exactly this one file.
        source = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(READING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    return conform_readings(raw, nan_as_null)


def hourly_state(stream: DataFrame) -> DataFrame:
    """Running sum and count of non-null power per meter and hour (valid readings)."""
    v = with_dt(stream).where(is_valid())
    return (v.groupBy("module", hour_start("dt").alias("dt"))
            .agg(F.sum("activePower").alias("pow_sum"), F.count("activePower").alias("pow_n")))


def _newest_attempt(rows: DataFrame) -> DataFrame:
    """Rows of the newest attempt of each batch.

    The attempt table has one row per micro-batch, tiny next to the rows, so
    it is broadcast into a semi-join instead of shuffling rows by batch.
    """
    newest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(newest), ["batch_id", "attempt"], "left_semi").drop("attempt")


def _latest(path: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    rows = _newest_attempt(spark.read.parquet(os.path.join(path, "*")))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_hourly(spark: SparkSession, store: str) -> DataFrame:
    """The hourly table as of the last committed batch."""
    latest = _latest(os.path.join(store, "hours"), spark, KEYS)
    return latest.select("module", "dt", F.try_divide(F.col("pow_sum"), F.col("pow_n")).alias("hourly_pow"))


def _write_batch(df: DataFrame, folder: str, batch_id: int, attempt: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(attempt))
     .write.mode("errorifexists").parquet(os.path.join(folder, f"b{batch_id}-{attempt}")))


def run_hourly_rollup(spark: SparkSession, source: str, store: str,
                      zscore_alerts: bool = False, window: int = 24, threshold: float = 2.5) -> None:
    """Process every available reading file into the hourly store, then stop.

    With ``zscore_alerts`` each batch also recomputes the rolling z-score of
    the meters it touched and stores their standing alerts, which withdraws
    alerts that late readings have cleared and adds new ones.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        attempt = new_version_id()
        batch = batch.persist()  # used up to three times; the state is updated once
        try:
            write(batch, batch_id, attempt)
        finally:
            batch.unpersist()

    def write(batch: DataFrame, batch_id: int, attempt: str) -> None:
        if zscore_alerts:
            touched = batch.select("module").distinct()
            _write_batch(touched, os.path.join(store, "touched"), batch_id, attempt)
        _write_batch(batch, os.path.join(store, "hours"), batch_id, attempt)
        if not zscore_alerts:
            return
        series = current_hourly(batch.sparkSession, store).join(touched, "module", "left_semi")
        alerts = (rolling_zscore(series, ["module"], window=window, threshold=threshold)
                  .where("zscore_anomaly").select("module", "dt", "hourly_pow", "z_score"))
        _write_batch(alerts, os.path.join(store, "alerts"), batch_id, attempt)

    state = hourly_state(readings_stream(spark, source))
    query = (state.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", os.path.join(store, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Standing alerts: for each meter, those of the latest batch that touched it."""
    touched = _latest(os.path.join(store, "touched"), spark, ["module"]).select("module", "batch_id")
    alerts = _newest_attempt(spark.read.parquet(os.path.join(store, "alerts", "*")))
    return (alerts.join(touched, ["module", "batch_id"], "inner")
            .select("module", "dt", "hourly_pow", "z_score"))


def run_idle_alerts(spark: SparkSession, source: str, sink: str) -> DataFrame:
    """Stream every reading drawing power while stopped into an exactly-once file sink."""
    s = readings_stream(spark, source, nan_as_null=False)
    alerts = s.where(drawing_while_stopped()).select("module", "localtime", "activePower", "operation")
    query = (alerts.writeStream.format("parquet").outputMode("append")
             .option("path", os.path.join(sink, "alerts"))
             .option("checkpointLocation", os.path.join(sink, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(os.path.join(sink, "alerts"))
