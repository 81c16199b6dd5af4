"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.session import checkpoint_root, ship_package


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def map_batches(df: DataFrame, step: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def spread(items: list | str, most: int, run: int) -> list:
    """``items`` as one run, or of more than ``most`` items that many, in runs spread evenly from start to end."""
    if len(items) <= most:
        return [items]
    count = max(2, most // run)
    return [items[at:at + run] for at in ((len(items) - run) * k // (count - 1) for k in range(count))]


def keep_first(docs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest doc_id.

    ``groups`` has for each row of ``docs`` its ``doc_id``, ``text_hash`` (xxhash64 of the
    text), ``kept`` (whether it has its group's smallest id) and the column ``group``.  Rows
    are told apart by id and text, so documents that share an id, or have none, are decided
    one by one.  Of several rows with the smallest id, one of those with the smallest
    text_hash stays.
    """
    checkpoint_root(docs.sparkSession)
    groups = groups.select("doc_id", "text_hash", "kept", F.col(group).alias("group")).checkpoint()
    tied = (groups.where("kept").groupBy("group")
            .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("of"), F.min("text_hash").alias("print"))
            .where("n > 1").checkpoint())

    def without(rows: DataFrame) -> DataFrame:
        gone = rows.select(F.col("doc_id").alias("_of"), F.col("text_hash").alias("_print")).distinct()
        same = docs["doc_id"].eqNullSafe(gone["_of"]) & (F.xxhash64(docs["text"]) == gone["_print"])
        return docs.join(gone, same, "left_anti")

    copies = groups.where("NOT kept")
    if tied.isEmpty():  # as long as ids are unique
        return without(copies)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("own"))
    one = (rows.join(tied, rows["id"].eqNullSafe(tied["of"]) & (rows["own"] == tied["print"]))
           .dropDuplicates(["group"]).select("row.*"))
    tied_rows = groups.where("kept").join(tied.select("group"), "group", "left_semi")
    return without(copies.unionByName(tied_rows.select(*copies.columns))).union(one)
