"""Hourly site totals in which a silent meter counts with its usual power."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days before and after a silent hour whose power at the same hour makes its estimate.
DAYS = 7


def estimated_hours(hourly: DataFrame, days: int = DAYS) -> DataFrame:
    """Estimates for the hours between two measured ones of a meter that have no value themselves.

    ``hourly`` holds ``site``, ``module``, ``dt`` and non-null ``hourly_pow``.  An estimate is the mean
    of the measured values at the same hour up to ``days`` days away.  Hours farther than that from both
    ends of a gap can have none, so of a long gap only its two ends are listed.
    """
    following = F.lead("dt").over(Window.partitionBy("module").orderBy("dt"))
    hour, reach = F.expr("INTERVAL 1 HOUR"), F.expr(f"INTERVAL {24 * days} HOURS")
    gaps = hourly.withColumn("_next", following).where(F.col("_next") > F.col("dt") + hour)
    first, last = F.col("dt") + hour, F.col("_next") - hour
    early = F.sequence(first, F.least(last, F.col("dt") + reach), hour)
    late = F.sequence(F.greatest(first, F.col("_next") - reach), last, hour)
    silent = gaps.select("site", "module", F.explode(F.array_union(early, late)).alias("dt"))
    same_hour = (Window.partitionBy("module", F.hour("dt")).orderBy(F.unix_date(F.to_date("dt")))
                 .rangeBetween(-days, days))
    return (hourly.select("site", "module", "dt", "hourly_pow")
            .unionByName(silent.withColumn("hourly_pow", F.lit(None).cast("double")))
            .withColumn("estimate", F.avg("hourly_pow").over(same_hour))
            .where("hourly_pow IS NULL AND estimate IS NOT NULL").select("site", "module", "dt", "estimate"))


def repaired_total(hourly: DataFrame) -> DataFrame:
    """Measured and estimated power of each site and hour, and how many meters each comes from."""
    measured = hourly.where("hourly_pow IS NOT NULL")
    rows = measured.select("site", "dt", "hourly_pow", F.lit(None).cast("double").alias("estimate")).unionByName(
        estimated_hours(measured).select("site", "dt", F.lit(None).cast("double").alias("hourly_pow"), "estimate"))
    sums = rows.groupBy("site", "dt").agg(
        F.coalesce(F.sum("hourly_pow"), F.lit(0.0)).alias("measured_pow"),
        F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("estimated_pow"),
        F.count("hourly_pow").alias("n_measured"), F.count("estimate").alias("n_estimated"))
    return sums.select("site", "dt", (F.col("measured_pow") + F.col("estimated_pow")).alias("hourly_pow"),
                       "measured_pow", "estimated_pow", "n_measured", "n_estimated")
