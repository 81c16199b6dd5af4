"""Stored summaries cut into parts, such as days or months, of which an increment rewrites only some.

Rows of the store are summaries that can be merged with others of the same key.  An increment is
written first, cut into parts.  Where the store already holds a part, its rows and the new ones are
merged into a new folder; a new part stays where it was written; every other part keeps its files.
Then one small record names the folder of every part and how far input was taken.  Readers and later
runs trust only such records, so a run that stopped before its record is simply done again, and no
input is skipped or counted twice.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meterflow.sources.versions import new_version_id

RECORD_SCHEMA = "version long, until string, parts map<string,string>"


def last_record(spark: SparkSession, store: str) -> dict | None:
    """The newest record of the store, or None before the first run."""
    try:
        row = (spark.read.schema(RECORD_SCHEMA).json(os.path.join(store, "_progress"))
               .orderBy(F.col("version").desc()).first())
    except AnalysisException:
        return None
    return None if row is None else row.asDict()


def _read(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_store(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """All stored rows as of the newest record; none before the first run."""
    record = last_record(spark, store)
    return _read(spark, sorted(record["parts"].values()) if record else [], schema)


def _write(rows: DataFrame, part: str, store: str, version: int) -> dict[str, str]:
    """Write rows into a new folder, cut by the text ``part``; returns each part's folder."""
    folder = os.path.join(store, "parts", f"v{version}-{new_version_id()}")
    (rows.selectExpr("*", f"{part} AS part").hint("rebalance", "part")
     .write.mode("errorifexists").partitionBy("part").parquet(folder))
    found = rows.sparkSession.read.schema("part string").parquet(folder).distinct().collect()  # days or months
    return {r["part"]: os.path.join(folder, f"part={r['part']}") for r in found}


def add_received(readings: DataFrame, store: str, until: datetime.datetime | None, schema: str, part: str,
                 summarise: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]) -> bool:
    """Add the readings received since the last run and before ``until``; when None, all that are there.

    ``summarise`` turns readings into rows of ``schema``, ``merge`` makes one row of those that share a
    key, and ``part`` is the SQL text of a row's part, made of letters, digits and hyphens.  Progress is
    always the time up to which input was read, so readings that arrive after an open-ended run are
    taken by the next one.  Returns False when nothing is left to add.
    """
    spark = readings.sparkSession
    record = last_record(spark, store) or {"version": -1, "until": None, "parts": {}}
    if until is None:
        newest = readings.agg(F.max("received_at")).first()[0]
        if newest is None:
            return False
        until = newest + datetime.timedelta(microseconds=1)
    new = readings.where(F.col("received_at") < F.lit(until))
    if record["until"] is not None:
        taken = datetime.datetime.fromisoformat(record["until"])
        if taken >= until:
            return False
        new = new.where(F.col("received_at") >= F.lit(taken))

    version, parts = record["version"] + 1, dict(record["parts"])
    fresh = _write(summarise(new), part, store, version)
    again = sorted(fresh.keys() & parts.keys())
    parts |= fresh
    if again:
        both = [folders[p] for p in again for folders in (record["parts"], fresh)]
        parts |= _write(merge(_read(spark, both, schema)), part, store, version)
    _commit(spark, store, version, until, parts)
    return True


def _commit(spark: SparkSession, store: str, version: int, until: datetime.datetime, parts: Mapping[str, str]) -> None:
    record = spark.createDataFrame([(version, until.isoformat(), dict(parts))], RECORD_SCHEMA)
    record.coalesce(1).write.mode("append").json(os.path.join(store, "_progress"))
