"""Forecasting features on hourly series.

Row features count rows in time order (a missing hour shifts them); clock
features look up exact timestamps.  Every window is partitioned by the
series key and ordered by time, and all features of one key share a single
shuffle and one ``Window`` node.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import cyclical_columns, hour_index

FEATURES = ["hour", "hour_sin", "hour_cos", "lag_1", "lag_24", "lag_168",
            "rolling_mean_24", "rolling_std_24", "rolling_mean_168"]
TARGET = "hourly_pow"


def _ordered(keys: Sequence[str], time_col: str) -> Window:
    return Window.partitionBy(*keys).orderBy(time_col)


def row_lags(keys: Sequence[str], lags: Sequence[int], value: str = TARGET,
             time_col: str = "dt", prefix: str = "lag_") -> dict[str, Column]:
    w = _ordered(keys, time_col)
    return {f"{prefix}{k}": F.lag(value, k).over(w) for k in lags}


def trailing(keys: Sequence[str], n: int, agg: str, value: str = TARGET,
             time_col: str = "dt") -> Column:
    """Aggregate over the ``n`` rows before the current one; null unless all ``n`` are non-null."""
    frame = _ordered(keys, time_col).rowsBetween(-n, -1)
    fn = {"mean": F.avg, "std": F.stddev_samp}[agg]
    return F.when(F.count(value).over(frame) == n, fn(value).over(frame))


def lag_features(series: DataFrame, keys: Sequence[str], value: str = TARGET,
                 lags: Sequence[int] = (1, 24, 168)) -> DataFrame:
    """Value 1, 24 and 168 rows back within each key."""
    return series.select(*keys, "dt", value,
                         *[c.alias(n) for n, c in row_lags(keys, lags, value).items()])


def rolling_features(series: DataFrame, keys: Sequence[str], value: str = TARGET) -> DataFrame:
    """Trailing mean and sample deviation of the previous 24 rows and mean of the previous 168."""
    return series.select(
        *keys, "dt", value,
        trailing(keys, 24, "mean", value).alias("rolling_mean_24"),
        trailing(keys, 24, "std", value).alias("rolling_std_24"),
        trailing(keys, 168, "mean", value).alias("rolling_mean_168"))


def feature_columns(keys: Sequence[str], value: str = TARGET) -> dict[str, Column]:
    hour = F.hour("dt").cast("int")
    cols: dict[str, Column] = {"hour": hour}
    cols.update(cyclical_columns(hour))
    cols.update(row_lags(keys, (1, 24, 168), value))
    cols["rolling_mean_24"] = trailing(keys, 24, "mean", value)
    cols["rolling_std_24"] = trailing(keys, 24, "std", value)
    cols["rolling_mean_168"] = trailing(keys, 168, "mean", value)
    return cols


def feature_table(series: DataFrame, keys: Sequence[str], value: str = TARGET,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Hour terms, row lags and trailing statistics; rows with any null dropped.

    Features are computed on the whole series before the warm-up rows are
    dropped, so each key loses its first 168 rows.
    """
    cols = feature_columns(keys, value)
    out = series.select(*keys, "dt", value, *extra, *[c.alias(n) for n, c in cols.items()])
    return out.dropna(subset=[value, *FEATURES])


def series_features(series: DataFrame, keys: Sequence[str] = ("module",),
                    value: str = TARGET) -> DataFrame:
    """Per-series lag_1, lag_24 and the trailing 24-row mean; warm-up rows kept."""
    lags = row_lags(keys, (1, 24), value)
    return series.select(*keys, "dt", value, *[c.alias(n) for n, c in lags.items()],
                         trailing(keys, 24, "mean", value).alias("rolling_mean_24"))


def time_lags(series: DataFrame, keys: Sequence[str], value: str = TARGET,
              hours: Sequence[int] = (1, 24, 168)) -> DataFrame:
    """Value at exactly ``dt - h`` hours, null when no row has that time.

    A range frame of width zero on the hour index finds the row ``h`` hours
    back, so all lags come from one sort per key instead of one join each.
    """
    idx = series.withColumn("_h", hour_index("dt"))
    w = Window.partitionBy(*keys).orderBy("_h")
    lags = [F.max(value).over(w.rangeBetween(-h, -h)).alias(f"lag_{h}h") for h in hours]
    return idx.select(*keys, "dt", value, *lags)


def forecast_state(series: DataFrame, keys: Sequence[str], value: str = TARGET) -> DataFrame:
    """Last hour and value, mean and deviation of the last 24 rows, mean of the last 168."""
    w = Window.partitionBy(*keys).orderBy(F.col("dt").desc())
    ranked = series.withColumn("_rn", F.row_number().over(w))
    v = F.col(value)
    recent24 = F.when(F.col("_rn") <= 24, v)
    recent168 = F.when(F.col("_rn") <= 168, v)
    return (ranked.groupBy(*keys).agg(
        F.max("dt").alias("last_dt"),
        F.max(F.when(F.col("_rn") == 1, v)).alias("last_pow"),
        F.avg(recent24).alias("mean_24"),
        F.stddev_samp(recent24).alias("std_24"),
        F.avg(recent168).alias("mean_168"),
        F.count(F.lit(1)).alias("n_rows")))


def default_cutoff(series: DataFrame, holdout_hours: int = 720):
    """Greatest ``dt`` of the series minus ``holdout_hours`` (a single scalar)."""
    last = series.agg(F.max("dt")).first()[0]
    return None if last is None else last - timedelta(hours=holdout_hours)


def time_split(features: DataFrame, cutoff) -> DataFrame:
    """Tag rows 'train' before ``cutoff`` and 'holdout' from it on."""
    return features.withColumn(
        "split", F.when(F.col("dt") < F.lit(cutoff).cast("timestamp_ntz"), "train")
        .otherwise("holdout"))


def time_series_folds(features: DataFrame, keys: Sequence[str], n_splits: int = 3) -> DataFrame:
    """Expanding time-ordered folds: fold ``i`` validates the ``i``-th of the last
    ``n_splits`` blocks of ``floor(n/(n_splits+1))`` rows and trains on all earlier rows."""
    w = Window.partitionBy(*keys).orderBy("dt")
    whole = Window.partitionBy(*keys)
    numbered = (features.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))
                .withColumn("_n", F.count(F.lit(1)).over(whole))
                .withColumn("_t", F.floor(F.col("_n") / (n_splits + 1)))
                .where(F.col("_t") > 0))
    folds = numbered.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    start = F.col("_n") - (n_splits - F.col("fold")) * F.col("_t")
    stop = start + F.col("_t")
    return (folds.where(F.col("pos") < stop)
            .withColumn("role", F.when(F.col("pos") >= start, "valid").otherwise("train"))
            .drop("_n", "_t"))


def forecast_horizon(series: DataFrame, keys: Sequence[str], n_hours: int = 672) -> DataFrame:
    """``n_hours`` hourly timestamps after each key's last history hour."""
    last = series.groupBy(*keys).agg(F.max("dt").alias("_last"))
    steps = last.select(*keys, "_last",
                        F.explode(F.sequence(F.lit(1), F.lit(n_hours))).alias("step"))
    return steps.select(*keys, F.col("step").cast("int").alias("step"),
                        (F.col("_last") + F.make_dt_interval(hours=F.col("step"))).alias("dt"))
