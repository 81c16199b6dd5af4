"""Stopped stretches: maximal runs of consecutive readings reporting ``operation = 0``.

Runs are found without ordering a meter's whole history in one task, which
would put the busiest meter (a large share of all rows) on one executor.
Readings are cut into one-hour blocks per meter:

1. inside each block (bounded by one hour of one meter), a row starts a run
   when it is stopped and the row before it is not;
2. a per-block summary (last state, last run start) is carried across blocks
   with a window over the blocks of a meter, at most one row per hour of
   history, so a run open at the end of a block continues into the next;
3. every stopped row gets the key of the run it belongs to, and the runs are
   aggregated.

A missing running flag counts as not stopped.  Readings are ordered by
time, then arrival, then power.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import hour_start


def stopped_stretches(valid: DataFrame, key: str = "module") -> DataFrame:
    """One row per stretch: start and end time, readings, duration and power drawn."""
    order = F.struct("dt", "received_at", "activePower")
    rows = valid.select(key, "dt", "received_at", "activePower",
                        F.coalesce(F.col("operation") == 0, F.lit(False)).alias("s"),
                        hour_start("dt").alias("_blk")).withColumn("_o", order)
    in_block = Window.partitionBy(key, "_blk").orderBy("_o")
    rows = rows.withColumn("_prev", F.lag("s").over(in_block))

    blocks = rows.groupBy(key, "_blk").agg(F.max_by("s", "_o").alias("_last_s"))
    over_blocks = Window.partitionBy(key).orderBy("_blk")
    blocks = blocks.withColumn("_prev_block_s", F.coalesce(F.lag("_last_s").over(over_blocks), F.lit(False)))
    rows = rows.join(blocks.select(key, "_blk", "_prev_block_s"), [key, "_blk"], "inner")
    start = F.col("s") & ~F.coalesce(F.col("_prev"), F.col("_prev_block_s"))
    rows = rows.withColumn("_start", F.when(start, F.col("_o")))
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.last("_start", ignorenulls=True).over(so_far))

    # The run open at the end of each block, carried into the next block.
    ends = rows.groupBy(key, "_blk").agg(F.max_by("s", "_o").alias("_last_s"),
                                         F.max("_start").alias("_last_start"))
    upto = over_blocks.rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.withColumn("_open", F.when(F.col("_last_s"),
                                           F.last("_last_start", ignorenulls=True).over(upto)))
    ends = ends.withColumn("_carried", F.lag("_open").over(over_blocks))
    rows = rows.join(ends.select(key, "_blk", "_carried"), [key, "_blk"], "inner")

    member = rows.where("s").withColumn("_run", F.coalesce("_local", "_carried"))
    runs = member.groupBy(key, "_run").agg(
        F.min("dt").alias("start_dt"), F.max("dt").alias("end_dt"),
        F.count(F.lit(1)).alias("n_readings"), F.avg("activePower").alias("mean_power"),
        F.max("activePower").alias("max_power"))
    hours = F.timestamp_diff("SECOND", F.col("start_dt"), F.col("end_dt")) / 3600.0
    return runs.select(key, "start_dt", "end_dt", "n_readings", hours.alias("duration_h"),
                       "mean_power", "max_power")
