"""Distributed ordering and ranking.

A rank over a whole table must not pull every row into one task.  The rows
are range-partitioned and sorted in parallel, each partition counts its rows,
and a row's rank is the count of all earlier partitions plus its position in
its own.  Only the per-partition counts, one row per partition, are
broadcast.  The sorted, tagged rows are checkpointed once so both passes see
the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import checkpoint_root


def rank_by(df: DataFrame, order: Sequence[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (a total order).

    Ties in ``order`` must be broken by the caller (for example by key) so the
    positions are reproducible.  ``kind`` is the type of ``name``; tables of over two
    thousand million rows need ``long``.
    """
    checkpoint_root(df.sparkSession)
    pid = F.spark_partition_id()
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", pid)
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(pid.cast("long"), 33))
              .checkpoint())
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(prior), F.lit(0)))
               .select("_pid", "_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast(kind))
            .drop("_pid", "_pos", "_off"))


def ranked_counts(flags: DataFrame, key: str = "module", flag: str = "zscore_anomaly",
                  out: str = "anomaly_count") -> DataFrame:
    """Rows with ``flag`` true per key, most first, ties by key; keys without any left out."""
    counts = (flags.where(F.col(flag)).groupBy(key)
              .agg(F.count(F.lit(1)).alias(out)))
    return rank_by(counts, [F.col(out).desc(), F.col(key).asc()])
