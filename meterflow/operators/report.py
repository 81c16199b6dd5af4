"""Monitoring-report operators over scored series.

Both detectors score the same ``(key, dt)`` rows, so the scored frames are
combined once and every report below is a filter or one grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLAG_COLUMNS = ("zscore_anomaly", "iso_anomaly")


def require_flags(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> None:
    missing = [f for f in flags if f not in df.columns]
    if missing:
        raise ValueError(f"flag columns unavailable: {missing}")


def consensus(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hours flagged by both detectors, with value and z-score."""
    require_flags(scored)
    return (scored.where(F.col("zscore_anomaly") & F.col("iso_anomaly"))
            .select(*keys, "dt", "hourly_pow", "z_score"))


def zscore_direction(z: Column) -> Column:
    return F.when(z > 0, "surge").when(z < 0, "drop")


def with_level(scored: DataFrame, keys: Sequence[str], value: str = "hourly_pow") -> DataFrame:
    """Add ``site_mean``: the key's mean over all its rows, flagged or not."""
    return scored.withColumn("site_mean", F.avg(value).over(Window.partitionBy(*keys)))


def level_direction(scored: DataFrame, keys: Sequence[str], value: str = "hourly_pow") -> DataFrame:
    """Forest-flagged hours labelled surge (above the key's mean level) or drop."""
    lv = with_level(scored, keys, value).where(F.col("iso_anomaly"))
    return lv.select(*keys, "dt", value, "site_mean",
                     F.when(F.col(value) > F.col("site_mean"), "surge").otherwise("drop")
                     .alias("direction"))


def anomaly_matrix(scored: DataFrame, keys: Sequence[str], value: str = "hourly_pow") -> DataFrame:
    """Per key: surge, drop and total counts for z-score, forest and both, zeros kept."""
    require_flags(scored)
    lv = with_level(scored, keys, value)
    z, iso = F.col("zscore_anomaly"), F.col("iso_anomaly")
    zs = F.col("z_score")
    above = F.col(value) > F.col("site_mean")
    both = z & iso
    counts = lv.groupBy(*keys).agg(
        F.count_if(z & (zs > 0)).alias("z_surge"), F.count_if(z & (zs < 0)).alias("z_drop"),
        F.count_if(iso & above).alias("f_surge"), F.count_if(iso & ~above).alias("f_drop"),
        F.count_if(both & (zs > 0)).alias("b_surge"), F.count_if(both & (zs < 0)).alias("b_drop"))
    rows = F.array(
        F.struct(F.lit("surge").alias("direction"), F.col("z_surge").alias("zscore"),
                 F.col("f_surge").alias("forest"), F.col("b_surge").alias("both")),
        F.struct(F.lit("drop").alias("direction"), F.col("z_drop").alias("zscore"),
                 F.col("f_drop").alias("forest"), F.col("b_drop").alias("both")),
        F.struct(F.lit("total").alias("direction"),
                 (F.col("z_surge") + F.col("z_drop")).alias("zscore"),
                 (F.col("f_surge") + F.col("f_drop")).alias("forest"),
                 (F.col("b_surge") + F.col("b_drop")).alias("both")))
    return counts.select(*keys, F.explode(rows).alias("_r")).select(*keys, "_r.*")
