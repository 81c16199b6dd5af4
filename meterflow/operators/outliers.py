"""Interquartile-fence outliers of raw readings per meter.

Fences are ``[q1 - k*IQR, q3 + k*IQR]`` with ``k = 3``; a value on a fence is
normal and a missing value is an outlier.  Quartiles come from the exact
distributed quantiles, or from a mergeable sketch when a bounded rank error
is acceptable; either way fences are computed per meter and joined back to
the readings, so no meter's rows are gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.quantiles import approx_quantiles, exact_quantiles, join_spread

FENCE_MULTIPLIER = 3.0


def _fences(q: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return (q.withColumn("lower", F.col("q1") - F.lit(k) * iqr)
            .withColumn("upper", F.col("q3") + F.lit(k) * iqr))


def outside(value: str) -> Column:
    v = F.col(value)
    return ~F.coalesce(v.between(F.col("lower"), F.col("upper")), F.lit(False))


def iqr_fences(df: DataFrame, keys: Sequence[str], value: str, k: float = FENCE_MULTIPLIER,
               approx_rank_error: float | None = None) -> DataFrame:
    probs = {"q1": 0.25, "q3": 0.75}
    if approx_rank_error is None:
        q = exact_quantiles(df, keys, value, probs)
    else:
        q = approx_quantiles(df, keys, value, probs, approx_rank_error)
    return _fences(q, k).drop("n")


def iqr_outliers(df: DataFrame, keys: Sequence[str], value: str,
                 k: float = FENCE_MULTIPLIER) -> DataFrame:
    """Every row with its group's ``lower``/``upper`` fences and ``is_outlier``."""
    fences = iqr_fences(df, keys, value, k).select(*keys, "lower", "upper")
    return (join_spread(df, fences, keys, "left")
            .withColumn("is_outlier", outside(value)))


def outlier_counts(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows and outliers per group; groups without outliers keep a zero."""
    return flagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.count_if("is_outlier").alias("n_outliers"))


def approx_iqr_outlier_counts(df: DataFrame, keys: Sequence[str], value: str,
                              rank_error: float = 0.01, k: float = FENCE_MULTIPLIER) -> DataFrame:
    """Outlier counts against fences from approximate quartiles (rank error <= ``rank_error*n``)."""
    fences = iqr_fences(df, keys, value, k, approx_rank_error=rank_error)
    counted = (join_spread(df, fences, keys, "left")
               .withColumn("is_outlier", outside(value)))
    return counted.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in ("q1", "q3", "lower", "upper")],
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_outlier").alias("n_outliers"))
