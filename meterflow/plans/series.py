"""Hourly series jobs: rollups, features, splits and the rolling z-score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import cyclical_columns
from meterflow.operators import features as feat
from meterflow.operators import rollup, zscore
from meterflow.operators.ranking import ranked_counts
from meterflow.plans.sqlparts import (
    MODULE_HOURLY_CTE,
    MODULE_ZSCORE_CTE,
    SITE_FEATURES_CTE,
    SITE_HOURLY_CTE,
    SITE_ZSCORE_CTE,
    with_ctes,
)
from meterflow.sources.readings import valid_readings
from meterflow.sources.tables import Tables, parsed_horizon

SITE = ["site"]
MODULE = ["module"]


# ---------------------------------------------------------------- building blocks

def module_hourly(tables: Tables) -> DataFrame:
    return rollup.hourly_by_series(valid_readings(tables.readings))


def site_hourly(tables: Tables) -> DataFrame:
    return rollup.hourly_site_total(module_hourly(tables), tables.equipment)


def site_features(tables: Tables) -> DataFrame:
    return feat.feature_table(site_hourly(tables), SITE)


def module_zscore(tables: Tables) -> DataFrame:
    return zscore.rolling_zscore(module_hourly(tables), MODULE)


def site_zscore(tables: Tables) -> DataFrame:
    """Z-score on the site feature rows, so frames restart after the warm-up."""
    base = site_features(tables).select("site", "dt", "hourly_pow")
    return zscore.rolling_zscore(base, SITE)


# ---------------------------------------------------------------- rollups

def hourly_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean active power of each meter in each clock hour."""
    return module_hourly(Tables(spark, data_dir))


HOURLY_BY_SERIES_SQL = with_ctes(MODULE_HOURLY_CTE, "SELECT module, dt, hourly_pow FROM mh")


def hourly_site_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and hour, the sum of its registered meters' hourly means."""
    return site_hourly(Tables(spark, data_dir))


HOURLY_SITE_TOTAL_SQL = with_ctes(SITE_HOURLY_CTE, "SELECT site, dt, hourly_pow FROM sh")


def hourly_multichannel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site hours of summed power and averaged currents and reactive power."""
    t = Tables(spark, data_dir)
    out = rollup.two_level_rollup(valid_readings(t.readings), t.equipment,
                                  rollup.MULTICHANNEL_SPEC)
    return out.select("site", "dt", *rollup.MULTICHANNEL_SPEC)


HOURLY_MULTICHANNEL_SQL = with_ctes(SITE_HOURLY_CTE, """
, m1 AS (
  SELECT module, date_trunc('hour', dt) AS dt, avg(activePower) AS p,
    avg(currentR) AS cr, avg(currentS) AS cs, avg(currentT) AS ct,
    avg(reactivePowerLagging) AS rl
  FROM valid GROUP BY 1, 2
)
SELECT e.site, m1.dt, coalesce(sum(p), 0.0) AS hourly_pow, avg(cr) AS currentR,
  avg(cs) AS currentS, avg(ct) AS currentT, avg(rl) AS reactivePowerLagging
FROM m1 JOIN equipment e ON m1.module = e.module GROUP BY 1, 2""")


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day of each site hour as sine and cosine over 24 hours."""
    s = site_hourly(Tables(spark, data_dir))
    hour = F.hour("dt").cast("int")
    return s.select("site", "dt", hour.alias("hour"),
                    *[c.alias(n) for n, c in cyclical_columns(hour).items()])


CYCLICAL_FEATURES_SQL = with_ctes(SITE_HOURLY_CTE, """
SELECT site, dt, CAST(hour(dt) AS INTEGER) AS hour, sin(2 * pi() * hour(dt) / 24) AS hour_sin,
  cos(2 * pi() * hour(dt) / 24) AS hour_cos FROM sh""")


# ---------------------------------------------------------------- features

def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site totals 1, 24 and 168 rows back."""
    return feat.lag_features(site_hourly(Tables(spark, data_dir)), SITE)


LAG_FEATURES_SQL = with_ctes(SITE_HOURLY_CTE, """
SELECT site, dt, hourly_pow, lag(hourly_pow, 1) OVER o AS lag_1,
  lag(hourly_pow, 24) OVER o AS lag_24, lag(hourly_pow, 168) OVER o AS lag_168
FROM sh WINDOW o AS (PARTITION BY site ORDER BY dt)""")


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing statistics of the site totals, current row excluded."""
    return feat.rolling_features(site_hourly(Tables(spark, data_dir)), SITE)


ROLLING_FEATURES_SQL = with_ctes(SITE_FEATURES_CTE, """
SELECT site, dt, hourly_pow, rolling_mean_24, rolling_std_24, rolling_mean_168 FROM sf0""")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready site feature rows without the warm-up."""
    return site_features(Tables(spark, data_dir)).select("site", "dt", "hourly_pow", *feat.FEATURES)


FEATURE_TABLE_SQL = with_ctes(SITE_FEATURES_CTE, """
SELECT site, dt, hourly_pow, hour, hour_sin, hour_cos, lag_1, lag_24, lag_168,
  rolling_mean_24, rolling_std_24, rolling_mean_168 FROM ft""")


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter lags and trailing mean, warm-up rows kept."""
    return feat.series_features(module_hourly(Tables(spark, data_dir)), MODULE)


SERIES_FEATURES_SQL = with_ctes(MODULE_HOURLY_CTE, """
SELECT module, dt, hourly_pow, lag(hourly_pow, 1) OVER o AS lag_1, lag(hourly_pow, 24) OVER o AS lag_24,
  CASE WHEN count(hourly_pow) OVER p = 24 THEN avg(hourly_pow) OVER p END AS rolling_mean_24
FROM mh WINDOW o AS (PARTITION BY module ORDER BY dt),
  p AS (PARTITION BY module ORDER BY dt ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)""")


def time_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site totals exactly 1, 24 and 168 clock hours earlier."""
    return feat.time_lags(site_hourly(Tables(spark, data_dir)), SITE)


TIME_LAGS_SQL = with_ctes(SITE_HOURLY_CTE, """
SELECT a.site, a.dt, a.hourly_pow, b.hourly_pow AS lag_1h, c.hourly_pow AS lag_24h,
  d.hourly_pow AS lag_168h
FROM sh a
LEFT JOIN sh b ON b.site = a.site AND b.dt = a.dt - INTERVAL 1 HOUR
LEFT JOIN sh c ON c.site = a.site AND c.dt = a.dt - INTERVAL 24 HOUR
LEFT JOIN sh d ON d.site = a.site AND d.dt = a.dt - INTERVAL 168 HOUR""")


def forecast_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last hour, recent means and deviation of each site total."""
    return feat.forecast_state(site_hourly(Tables(spark, data_dir)), SITE)


FORECAST_STATE_SQL = with_ctes(SITE_HOURLY_CTE, """
, rk AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY dt DESC) AS rn FROM sh)
SELECT site, max(dt) AS last_dt, max(CASE WHEN rn = 1 THEN hourly_pow END) AS last_pow,
  avg(CASE WHEN rn <= 24 THEN hourly_pow END) AS mean_24,
  stddev_samp(CASE WHEN rn <= 24 THEN hourly_pow END) AS std_24,
  avg(CASE WHEN rn <= 168 THEN hourly_pow END) AS mean_168, count(*) AS n_rows
FROM rk GROUP BY site""")


def time_split(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Train/holdout tag of the site feature rows at ``cutoff``
    (default: last site hour minus 720 hours)."""
    t = Tables(spark, data_dir)
    if cutoff is None:
        cutoff = feat.default_cutoff(site_hourly(t))
    return feat.time_split(site_features(t), cutoff).select("site", "dt", "hourly_pow", "split")


TIME_SPLIT_SQL = with_ctes(SITE_FEATURES_CTE, """
SELECT site, dt, hourly_pow,
  CASE WHEN dt < (SELECT max(dt) FROM sh) - INTERVAL 720 HOUR THEN 'train' ELSE 'holdout' END AS split
FROM ft""")


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three expanding time-ordered folds over each site's feature rows."""
    f = feat.time_series_folds(site_features(Tables(spark, data_dir)), SITE)
    return f.select("site", F.col("fold").cast("int").alias("fold"), "dt", "pos", "role")


TIME_SERIES_FOLDS_SQL = with_ctes(SITE_FEATURES_CTE, """
, num AS (
  SELECT site, dt, row_number() OVER (PARTITION BY site ORDER BY dt) - 1 AS pos,
    count(*) OVER (PARTITION BY site) AS n FROM ft
), fo AS (SELECT * FROM num, (SELECT unnest([0, 1, 2]) AS fold) WHERE n // 4 > 0)
SELECT site, CAST(fold AS INTEGER) AS fold, dt, CAST(pos AS BIGINT) AS pos,
  CASE WHEN pos >= n - (3 - fold) * (n // 4) THEN 'valid' ELSE 'train' END AS role
FROM fo WHERE pos < n - (2 - fold) * (n // 4)""")


def forecast_horizon(spark: SparkSession, data_dir: str, n_hours: int = 672) -> DataFrame:
    """672 future hours per site after its last history hour."""
    return feat.forecast_horizon(site_hourly(Tables(spark, data_dir)), SITE, n_hours)


FORECAST_HORIZON_SQL = with_ctes(SITE_HOURLY_CTE, """
, last AS (SELECT site, max(dt) AS last_dt FROM sh GROUP BY site)
SELECT site, CAST(s AS INTEGER) AS step, last_dt + s * INTERVAL 1 HOUR AS dt
FROM last, range(1, 673) t(s)""")


def read_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested forecast hours per site: rows, distinct parsed hours, unparseable rows, range."""
    h = parsed_horizon(Tables(spark, data_dir).horizon)
    return h.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("dt").alias("n_hours"),
        F.count_if(F.col("dt").isNull()).alias("n_bad"),
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))


READ_HORIZON_SQL = """
WITH h AS (SELECT site, CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS dt FROM horizon)
SELECT site, count(*) AS n_rows, count(DISTINCT dt) AS n_hours, count(*) - count(dt) AS n_bad,
  min(dt) AS first_dt, max(dt) AS last_dt FROM h GROUP BY site"""


# ---------------------------------------------------------------- z-score

def zscore_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling z-score flags on every meter's full hourly series."""
    return module_zscore(Tables(spark, data_dir)).select(
        "module", "dt", "hourly_pow", "rolling_mean", "rolling_std", "z_score", "zscore_anomaly")


ZSCORE_BY_SERIES_SQL = with_ctes(MODULE_ZSCORE_CTE, """
SELECT module, dt, hourly_pow, rolling_mean, rolling_std, z_score, zscore_anomaly FROM mzf""")


STREAM_ZSCORE_ALERTS_SQL = with_ctes(MODULE_ZSCORE_CTE, """
SELECT module, dt, hourly_pow, z_score FROM mzf WHERE zscore_anomaly""")


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score anomaly hours per meter, most first."""
    return ranked_counts(module_zscore(Tables(spark, data_dir))).select(
        "module", "anomaly_count", "rank")


ANOMALY_COUNTS_SQL = with_ctes(MODULE_ZSCORE_CTE, """
SELECT module, count(*) AS anomaly_count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, module) AS INTEGER) AS rank
FROM mzf WHERE zscore_anomaly GROUP BY module""")


def top_anomalous_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meter with the most z-score anomaly hours (ties to the smallest tag)."""
    counts = module_zscore(Tables(spark, data_dir)).where("zscore_anomaly").groupBy("module").agg(
        F.count(F.lit(1)).alias("anomaly_count"))
    return counts.orderBy(F.col("anomaly_count").desc(), F.col("module")).limit(1)


TOP_ANOMALOUS_SERIES_SQL = with_ctes(MODULE_ZSCORE_CTE, """
SELECT module, count(*) AS anomaly_count FROM mzf WHERE zscore_anomaly
GROUP BY module ORDER BY anomaly_count DESC, module LIMIT 1""")


def series_timeline(spark: SparkSession, data_dir: str, module: str | None = None) -> DataFrame:
    """One meter's scored hours in time order; default the most anomalous meter.

    The default meter is the one-row top-1 of the anomaly counts, applied as a
    broadcast semi-join, so the whole job is one Spark plan.
    """
    z = module_zscore(Tables(spark, data_dir))
    if module is None:
        chosen = (z.where("zscore_anomaly").groupBy("module").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.col("n").desc(), F.col("module")).limit(1).select("module"))
    else:  # reaches the scan: only this meter is scored
        return (z.where(F.col("module") == module)
                .select("module", "dt", "hourly_pow", "z_score", "zscore_anomaly").orderBy("dt"))
    return (z.join(F.broadcast(chosen), "module", "left_semi")
            .select("module", "dt", "hourly_pow", "z_score", "zscore_anomaly").orderBy("dt"))


SERIES_TIMELINE_SQL = with_ctes(MODULE_ZSCORE_CTE, """
, top AS (SELECT module FROM mzf WHERE zscore_anomaly GROUP BY module
          ORDER BY count(*) DESC, module LIMIT 1)
SELECT module, dt, hourly_pow, z_score, zscore_anomaly FROM mzf
WHERE module IN (SELECT module FROM top) ORDER BY dt""")


def zscore_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling z-score flags on the site feature rows."""
    return site_zscore(Tables(spark, data_dir)).select(
        "site", "dt", "hourly_pow", "rolling_mean", "rolling_std", "z_score", "zscore_anomaly")


ZSCORE_TOTAL_SQL = with_ctes(SITE_ZSCORE_CTE, """
SELECT site, dt, hourly_pow, rolling_mean, rolling_std, z_score, zscore_anomaly FROM szf""")


def zscore_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge or drop label of each flagged site hour."""
    z = site_zscore(Tables(spark, data_dir)).where("zscore_anomaly")
    return z.select("site", "dt", "hourly_pow", "z_score",
                    F.when(F.col("z_score") > 0, "surge").when(F.col("z_score") < 0, "drop")
                    .alias("direction"))


ZSCORE_DIRECTION_SQL = with_ctes(SITE_ZSCORE_CTE, """
SELECT site, dt, hourly_pow, z_score,
  CASE WHEN z_score > 0 THEN 'surge' WHEN z_score < 0 THEN 'drop' END AS direction
FROM szf WHERE zscore_anomaly""")


def anomaly_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged site hours with value and score, by site then time."""
    z = site_zscore(Tables(spark, data_dir)).where("zscore_anomaly")
    return z.select("site", "dt", "hourly_pow", "z_score").orderBy("site", "dt")


ANOMALY_LIST_SQL = with_ctes(SITE_ZSCORE_CTE, """
SELECT site, dt, hourly_pow, z_score FROM szf WHERE zscore_anomaly ORDER BY site, dt""")
