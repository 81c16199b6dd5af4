"""The meter registry, requested forecast hours and a folder of input tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import parse_iso_time
from meterflow.sources.readings import read_readings


def read_equipment(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_horizon_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def parsed_horizon(horizon: DataFrame) -> DataFrame:
    """Horizon rows with ``dt``, the parsed requested hour (null if it does not parse)."""
    return horizon.withColumn("dt", parse_iso_time("datetime"))


def requested_hours(horizon: DataFrame) -> DataFrame:
    """Distinct parseable (site, dt) requests; repeated rows count once."""
    return (parsed_horizon(horizon).where(F.col("dt").isNotNull())
            .select("site", "dt").distinct())


@dataclass
class Tables:
    """Lazily read input tables of one data folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    @property
    def readings(self) -> DataFrame:
        return read_readings(self.spark, self.path("readings"))

    @property
    def raw_readings(self) -> DataFrame:
        """Readings bound and typed by name, with NaN kept as stored."""
        return read_readings(self.spark, self.path("readings"), nan_as_null=False)

    @property
    def equipment(self) -> DataFrame:
        return read_equipment(self.spark, self.path("equipment"))

    @property
    def horizon(self) -> DataFrame:
        return read_horizon_table(self.spark, self.path("horizon"))
