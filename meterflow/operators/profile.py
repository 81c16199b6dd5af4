"""Exploratory profiles of readings and hourly series.

Each profile is one or two aggregation passes; none collects input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import calendar_columns, safe_divide
from meterflow.operators.quantiles import GLOBAL_KEY, exact_quantiles
from meterflow.operators.ranking import rank_by
from meterflow.session import ship_package


def dataset_overview(readings: DataFrame, valid_flag: Column, key: str = "module") -> DataFrame:
    """Row counts, time range of valid rows and the sorted distinct keys.

    Distinct keys are found by a shuffle aggregate first, so only one value
    per key reaches the final list.
    """
    stats = readings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(valid_flag).alias("n_valid"),
        F.min(F.when(valid_flag, F.col("dt"))).alias("first_dt"),
        F.max(F.when(valid_flag, F.col("dt"))).alias("last_dt"))
    keys = (readings.where(F.col(key).isNotNull()).select(key).distinct()
            .agg(F.sort_array(F.collect_list(key)).alias("modules")))
    joined = stats.withColumn(GLOBAL_KEY, F.lit(0)).join(
        F.broadcast(keys.withColumn(GLOBAL_KEY, F.lit(0))), GLOBAL_KEY, "left")
    mods = F.coalesce(F.col("modules"), F.array().cast("array<string>"))
    return joined.select("n_rows", "n_valid", "first_dt", "last_dt",
                         F.size(mods).cast("long").alias("n_modules"), mods.alias("modules"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls per column in one pass, as ``(column_name, null_count)`` rows."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)")


def value_counts(df: DataFrame, column: str, out: str = "n") -> DataFrame:
    """Frequency of each non-null value, ranked most common first, ties by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(out))
    return rank_by(counts, [F.col(out).desc(), F.col(column).asc()])


def describe(df: DataFrame, value: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles, max of one column.

    The summary statistics ride along in the quantiles' first pass; a table
    without values still gives one row with count 0.
    """
    q = exact_quantiles(df, [], value, {"p25": 0.25, "p50": 0.5, "p75": 0.75},
                        extra={"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max})
    one = df.sparkSession.range(1).select(F.lit(0).alias(GLOBAL_KEY))
    joined = one.join(F.broadcast(q.withColumn(GLOBAL_KEY, F.lit(0))), GLOBAL_KEY, "left")
    return joined.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count"), "mean", "std",
                         "min", "p25", "p50", "p75", "max")


def series_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: n, mean, sample std, min, max; ranked by mean descending, nulls last."""
    v = F.col(value)
    stats = df.groupBy(key).agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                                F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                                F.max(v).alias("max"))
    return rank_by(stats, [F.col("mean").desc_nulls_last(), F.col(key).asc()])


def calendar_profile(series: DataFrame, keys: Sequence[str], value: str = "hourly_pow") -> DataFrame:
    """Mean by hour of day, by weekday and by weekend flag in one pass.

    Each row is tagged with its three (dimension, bucket) pairs and a single
    grouped aggregate computes every bucket.
    """
    cal = calendar_columns("dt")
    tags = F.array(*[F.struct(F.lit(d).alias("dimension"), cal[d].alias("bucket"))
                     for d in ("hour", "dow", "is_weekend")])
    tagged = series.select(*keys, value, F.explode(tags).alias("_t"))
    return (tagged.groupBy(*keys, F.col("_t.dimension").alias("dimension"),
                           F.col("_t.bucket").alias("bucket"))
            .agg(F.avg(value).alias("mean_pow"), F.count(F.lit(1)).alias("n_hours")))


def weekday_hour_pivot(series: DataFrame, keys: Sequence[str], value: str = "hourly_pow") -> DataFrame:
    """One row per key and weekday, columns h00..h23 holding the mean by hour of day."""
    cal = calendar_columns("dt")
    wide = (series.select(*keys, cal["dow"].alias("dow"), cal["hour"].alias("hour"), value)
            .groupBy(*keys, "dow").pivot("hour", list(range(24))).agg(F.avg(value)))
    return wide.select(*keys, "dow", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])


def pairwise_moments(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Pairwise-complete count and centred co-moments of every ordered channel pair.

    One pass: each task accumulates, over its Arrow batches, the sums needed
    for every pair at once with four matrix products (rows missing either
    value drop out through a presence mask), then Spark adds up the
    per-task rows.  Values are shifted by the global channel means first, so
    the sums lose no precision.  A single wide SQL aggregate of all pairs
    would exceed the code-generation field limit and run interpreted.
    Returns ``(col_a, col_b, n, sxx, syy, sxy)``.
    """
    channels = list(channels)
    k = len(channels)
    means = df.agg(*[F.avg(c) for c in channels]).first()
    shift = np.array([0.0 if v is None else float(v) for v in means])
    names = np.array(channels)

    def partials(batches):
        n = np.zeros((k, k))
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[channels].to_numpy(dtype=float) - shift
            m = (~np.isnan(x)).astype(float)
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sa += x0.T @ m
            saa += (x0 * x0).T @ m
            sab += x0.T @ x0
            for b in range(k):  # extremes of every channel on the rows that have channel b
                both = x[m[:, b] > 0]
                if len(both):
                    low[:, b] = np.fmin(low[:, b], np.fmin.reduce(both))
                    high[:, b] = np.fmax(high[:, b], np.fmax.reduce(both))
        i, j = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"col_a": names[i.ravel()], "col_b": names[j.ravel()], "n": n.ravel(),
                            "sa": sa.ravel(), "sb": sa.T.ravel(), "saa": saa.ravel(),
                            "sbb": saa.T.ravel(), "sab": sab.ravel(),
                            "lowa": low.ravel(), "higha": high.ravel(),
                            "lowb": low.T.ravel(), "highb": high.T.ravel()})

    ship_package(df.sparkSession)
    schema = ("col_a string, col_b string, n double, sa double, sb double, saa double, "
              "sbb double, sab double, lowa double, higha double, lowb double, highb double")
    sums = (df.select(*channels).mapInPandas(partials, schema)
            .groupBy("col_a", "col_b").agg(*[F.sum(c).alias(c) for c in
                                             ("n", "sa", "sb", "saa", "sbb", "sab")],
                                           *[F.min(c).alias(c) for c in ("lowa", "lowb")],
                                           *[F.max(c).alias(c) for c in ("higha", "highb")]))
    n = F.col("n")
    centred = lambda sq, a, b: F.col(sq) - F.try_divide(F.col(a) * F.col(b), n)
    # A constant channel has no spread; rounding would leave it a tiny one.
    spread = lambda c: F.when(F.col(f"high{c}") > F.col(f"low{c}"), centred(f"s{c}{c}", f"s{c}", f"s{c}")).otherwise(0.0)
    return sums.select("col_a", "col_b", n.cast("long").alias("n"),
                       spread("a").alias("sxx"), spread("b").alias("syy"),
                       centred("sab", "sa", "sb").alias("sxy"))


def _corr(n: Column, sxx: Column, syy: Column, sxy: Column, same: Column) -> Column:
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    r = safe_divide(sxy, F.sqrt(sxx * syy))
    return F.when(ok & same, F.lit(1.0)).when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def correlation_matrix(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered channel pair over pairwise-complete rows.

    Constant or too-short input gives null instead of an error.  Returns
    ``(col_a, col_b, corr, n)``, diagonal included.
    """
    m = pairwise_moments(df, channels)
    same = F.col("col_a") == F.col("col_b")
    return m.select("col_a", "col_b",
                    _corr(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy"), same).alias("corr"), "n")


def target_correlations(df: DataFrame, channels: Sequence[str], target: str) -> DataFrame:
    """Channels ranked by signed correlation with ``target``, nulls last, ties by name."""
    cm = correlation_matrix(df, list(dict.fromkeys([*channels, target])))
    long = cm.where(F.col("col_b") == target).where(F.col("col_a").isin(list(channels))).select(
        F.col("col_a").alias("channel"), "corr")
    # A fixed number of rows (one per channel), so a single ordered window is bounded.
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("channel"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))
