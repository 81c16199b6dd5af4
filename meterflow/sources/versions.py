"""Versioned outputs: every write goes to a new folder, recorded in a commit log.

A job never deletes or overwrites an existing path.  Each write creates a
fresh version folder under the table's base folder (failing if it somehow
exists), and only after the data is complete appends a one-row commit record
naming it.  Readers take the newest committed version, so a rerun after a
stop replaces what readers see without doubling it, and a write that died
before its commit is simply never read.  Commit records are small JSON
files written by Spark, so any shared filesystem works.
"""

from __future__ import annotations

import datetime
import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"
COMMIT_SCHEMA = "version string, path string, committed_at timestamp_ntz"


def new_version_id() -> str:
    """Sortable by creation time, unique across writers."""
    return f"{datetime.datetime.now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, base: str, fmt: str = "parquet",
                  options: Mapping[str, str] | None = None,
                  partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``base``; returns its folder."""
    version = new_version_id()
    path = os.path.join(base, f"v-{version}")
    w = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    commit(df.sparkSession, base, version, path)
    return path


def commit(spark: SparkSession, base: str, version: str, path: str) -> None:
    rec = spark.createDataFrame([(version, path, datetime.datetime.now())], COMMIT_SCHEMA)
    rec.coalesce(1).write.mode("append").json(os.path.join(base, COMMITS))


def current_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest committed version, or None if nothing was committed."""
    try:
        row = (spark.read.schema(COMMIT_SCHEMA).json(os.path.join(base, COMMITS))
               .orderBy(F.col("version").desc()).first())
    except AnalysisException:
        return None
    return None if row is None else row["path"]
