"""Alerts for meters that fall silent, from readings in arrival order.

What is known of a meter is kept as runs of consecutive hours with readings.  Each micro-batch adds its
hours and joins runs that now touch, so a late reading shortens, splits or removes the gap that it falls
into, and repeated readings change nothing.  A gap between two runs is an outage that has ended; a last
run that ends before the newest hour of any meter is one that still lasts.

Every batch writes the runs and its alerts to new folders and then a record that names them.  A batch
that is repeated after a restart starts from the runs of the batch before and gives the same alerts
under the same number, of which readers take the newest attempt.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meterflow.functions import hour_start
from meterflow.operators.rollup import registered
from meterflow.sources.readings import valid_readings
from meterflow.sources.versions import new_version_id
from meterflow.streaming.readings import readings_stream

RUNS_SCHEMA = "module string, first_hour timestamp_ntz, last_hour timestamp_ntz"
BATCH_SCHEMA = "batch_id long, attempt string, path string"
_HOUR = datetime.timedelta(hours=1)


def join_runs(runs: DataFrame) -> DataFrame:
    """Runs of hours that overlap or follow each other become one."""
    by_time = Window.partitionBy("module").orderBy("first_hour", "last_hour")
    reached = F.max("last_hour").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_hour") > reached + F.lit(_HOUR), F.lit(True)).cast("int")
    return (runs.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(by_time))
            .groupBy("module", "_run").agg(F.min("first_hour").alias("first_hour"), F.max("last_hour").alias("last_hour"))
            .drop("_run"))


def outages(runs: DataFrame, equipment: DataFrame) -> DataFrame:
    """Silent hours of registered meters between their first hour and the newest hour of any of them."""
    known = registered(runs, equipment)
    newest = F.lit(known.agg(F.max("last_hour")).first()[0]).cast("timestamp_ntz")
    started, ended = F.col("last_hour") + F.lit(_HOUR), F.lead("first_hour").over(Window.partitionBy("module").orderBy("first_hour"))
    return (known.select("site", "module", started.alias("started_at"), ended.alias("ended_at"))
            .withColumn("hours", F.timestamp_diff("HOUR", F.col("started_at"), F.coalesce("ended_at", newest + F.lit(_HOUR))))
            .where("hours > 0"))


def _batches(spark: SparkSession, store: str) -> DataFrame:
    """The newest attempt of every finished batch."""
    try:
        done = spark.read.schema(BATCH_SCHEMA).json(os.path.join(store, "_batches"))
    except AnalysisException:
        done = spark.createDataFrame([], BATCH_SCHEMA)
    return done.groupBy("batch_id").agg(F.max_by("path", "attempt").alias("path"), F.max("attempt").alias("attempt"))


def _runs(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """Runs as of the last finished batch, or of the last one before batch ``before``."""
    done = _batches(spark, store)
    if before is not None:
        done = done.where(F.col("batch_id") < before)
    last = done.orderBy(F.col("batch_id").desc()).first()
    if last is None:
        return spark.createDataFrame([], RUNS_SCHEMA)
    return spark.read.schema(RUNS_SCHEMA).parquet(os.path.join(last["path"], "runs"))


def _alerts(old: DataFrame, new: DataFrame) -> DataFrame:
    """What a batch changed: outages raised or withdrawn, and those whose end is new or has moved."""
    keys = ["site", "module", "started_at"]
    both = (old.withColumn("_old", F.lit(True)).withColumnsRenamed({"ended_at": "_ended", "hours": "_hours"})
            .join(new.withColumn("_new", F.lit(True)), keys, "full"))
    event = (F.when(F.col("_old").isNull(), "raised").when(F.col("_new").isNull(), "withdrawn")
             .when(~F.col("ended_at").eqNullSafe(F.col("_ended")), "changed"))
    return (both.withColumn("event", event).where("event IS NOT NULL")
            .select("event", *keys, F.when(F.col("_new"), F.col("ended_at")).otherwise(F.col("_ended")).alias("ended_at"),
                    F.coalesce("hours", "_hours").alias("hours")))


def run_outage_alerts(spark: SparkSession, source: str, store: str, equipment: DataFrame,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every reading file that is new since the last run, then stop."""
    def update(batch: DataFrame, batch_id: int) -> None:
        session, attempt = batch.sparkSession, new_version_id()
        path = os.path.join(store, "state", f"b{batch_id}-{attempt}")
        before = _runs(session, store, batch_id)
        hours = valid_readings(batch).select("module", hour_start("dt").alias("first_hour")).distinct()
        added = hours.withColumn("last_hour", F.col("first_hour"))
        join_runs(before.unionByName(added)).write.mode("errorifexists").parquet(os.path.join(path, "runs"))
        after = session.read.schema(RUNS_SCHEMA).parquet(os.path.join(path, "runs"))
        _alerts(outages(before, equipment), outages(after, equipment)).write.parquet(os.path.join(path, "alerts"))
        record = session.createDataFrame([(batch_id, attempt, path)], BATCH_SCHEMA)
        record.coalesce(1).write.mode("append").json(os.path.join(store, "_batches"))

    query = (readings_stream(spark, source, max_files_per_trigger).select("module", "localtime").writeStream
             .foreachBatch(update).option("checkpointLocation", os.path.join(store, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def standing_outages(spark: SparkSession, store: str, equipment: DataFrame) -> DataFrame:
    """Every outage as it is known after the last batch."""
    return outages(_runs(spark, store), equipment)


def alert_log(spark: SparkSession, store: str) -> DataFrame:
    """All alerts in the order of their batches, each once."""
    schema = ("event string, site string, module string, started_at timestamp_ntz, ended_at timestamp_ntz, hours long")
    folders = [(r["batch_id"], os.path.join(r["path"], "alerts")) for r in _batches(spark, store).collect()]  # a row a batch
    log = spark.createDataFrame([], "batch_id long, " + schema)
    if folders:
        rows = spark.read.schema(schema).parquet(*[f for _, f in folders])
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/state/b(\d+)-", 1).cast("long")
        log = rows.select(batch.alias("batch_id"), "*")
    return log
