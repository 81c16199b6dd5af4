"""Mergeable summaries of each meter's power per day, and monthly profiles made from them alone.

A summary holds counts, mean, squared deviations, extremes and a quantile sketch.  Summaries of the
same day, or of the days of a month, merge without the readings; all but the quantiles stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = ("module string, date date, n_rows long, n_values long, mean_kw double, squares double, "
                  "min_kw double, max_kw double, sketch binary")
#: Size of the quantile sketches.  At 2,000 a rank is off by about 0.2% of the values, and days with
#: fewer values are kept exactly.
SKETCH_SIZE = 2000


def summarise_days(readings: DataFrame) -> DataFrame:
    """One summary per meter and date of valid readings; missing power only counts as a row."""
    p = "activePower"
    return readings.groupBy("module", F.to_date("dt").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(p).alias("n_values"), F.avg(p).alias("mean_kw"),
        (F.var_pop(p) * F.count(p)).alias("squares"), F.min(p).alias("min_kw"), F.max(p).alias("max_kw"),
        F.kll_sketch_agg_double(p, SKETCH_SIZE).alias("sketch"))


def merge_summaries(summaries: DataFrame, keys: Sequence[str] = ("module", "date")) -> DataFrame:
    """One summary per key.  Deviations are moved to the common mean, so nothing cancels out."""
    group = Window.partitionBy(*keys)
    mean = F.try_divide(F.sum(F.col("n_values") * F.col("mean_kw")).over(group), F.sum("n_values").over(group))
    moved = F.col("squares") + F.col("n_values") * F.pow(F.col("mean_kw") - F.col("_mean"), 2)
    return summaries.withColumn("_mean", mean).groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_values").alias("n_values"), F.first("_mean").alias("mean_kw"),
        F.sum(moved).alias("squares"), F.min("min_kw").alias("min_kw"), F.max("max_kw").alias("max_kw"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.count(F.lit(1)).alias("n_merged")
    ).select(*keys, "n_rows", "n_values", "mean_kw", "squares", "min_kw", "max_kw", "sketch", "n_merged")


def monthly_profile(days: DataFrame) -> DataFrame:
    """Days, rows, values, mean, deviation, extremes and quantiles of each meter's power per month."""
    months = merge_summaries(days.withColumn("month", F.trunc("date", "month")), ["module", "month"])
    some = F.col("n_values") > 0
    return months.select(
        "module", "month", F.col("n_merged").alias("n_days"), "n_rows", "n_values", "mean_kw",
        F.when(F.col("n_values") > 1, F.sqrt(F.col("squares") / (F.col("n_values") - 1))).alias("std_kw"),
        "min_kw", "max_kw",
        *[F.when(some, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name)
          for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))])
