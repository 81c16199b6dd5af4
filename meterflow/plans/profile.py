"""Exploratory jobs over raw readings and site series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions import calendar_columns, hour_start
from meterflow.operators import autocorr, outliers, profile, rollup, stretches
from meterflow.operators.quantiles import approx_quantiles
from meterflow.plans.series import site_hourly
from meterflow.plans.sqlparts import MODULE_HOURLY_CTE, READINGS_CTE, SITE_HOURLY_CTE, with_ctes
from meterflow.sources.readings import (
    COMPLETE_COLUMNS,
    drawing_while_stopped,
    ELECTRICAL_CHANNELS,
    READING_COLUMNS,
    is_valid,
    valid_readings,
    with_dt,
)
from meterflow.sources.tables import Tables

ENERGY_TARIFF_WON_PER_KWH = 180.0
CARBON_KG_PER_KWH = 0.424


def _valid_sql_predicate(prefix: str = "") -> str:
    p = prefix
    return (f"{p}module IS NOT NULL AND regexp_full_match({p}localtime, '[0-9]{{14}}') "
            f"AND try_strptime({p}localtime, '%Y%m%d%H%M%S') IS NOT NULL")


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its packed time parsed (null where it does not parse)."""
    r = with_dt(Tables(spark, data_dir).readings)
    return r.select("module", "localtime", "received_at", "dt")


PARSE_READINGS_SQL = with_ctes(READINGS_CTE, "SELECT module, localtime, received_at, dt FROM r")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar terms of every valid reading."""
    v = valid_readings(Tables(spark, data_dir).readings)
    cal = calendar_columns("dt")
    return v.select("module", "dt", "activePower", *[c.alias(n) for n, c in cal.items()])


CALENDAR_FEATURES_SQL = with_ctes(READINGS_CTE, """
SELECT module, dt, activePower, CAST(hour(dt) AS INTEGER) AS hour, CAST(isodow(dt) - 1 AS INTEGER) AS dow,
  CAST(dt AS DATE) AS date, CAST(isodow(dt) >= 6 AS INTEGER) AS is_weekend,
  CAST(month(dt) AS INTEGER) AS month FROM valid""")


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with every measurement present, as stored."""
    raw = with_dt(Tables(spark, data_dir).raw_readings)
    cond = is_valid()
    for c in COMPLETE_COLUMNS:
        col = F.col(c)
        cond = cond & col.isNotNull()
        if c != "operation":
            cond = cond & ~F.isnan(col)
    return raw.where(cond).select(*READING_COLUMNS)


COMPLETE_READINGS_SQL = ("SELECT * FROM readings WHERE " + _valid_sql_predicate() + " AND "
                         + " AND ".join(f"{c} IS NOT NULL" + ("" if c == "operation" else f" AND NOT isnan({c})")
                                        for c in COMPLETE_COLUMNS))


def idle_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings drawing power while reported stopped; pushed down to the scan."""
    r = Tables(spark, data_dir).raw_readings
    return r.where(drawing_while_stopped()).select("module", "localtime", "activePower", "operation")


IDLE_CONSUMPTION_SQL = """
SELECT module, localtime, activePower, operation FROM readings
WHERE operation = 0 AND activePower > 0 AND NOT isnan(activePower)"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, valid time range and the meters present."""
    r = with_dt(Tables(spark, data_dir).readings)
    return profile.dataset_overview(r, is_valid())


DATASET_OVERVIEW_SQL = with_ctes(READINGS_CTE, """
SELECT (SELECT count(*) FROM r) AS n_rows, (SELECT count(*) FROM valid) AS n_valid,
  (SELECT min(dt) FROM valid) AS first_dt, (SELECT max(dt) FROM valid) AS last_dt,
  (SELECT count(DISTINCT module) FROM r) AS n_modules,
  (SELECT coalesce(list(DISTINCT module ORDER BY module), []) FROM r WHERE module IS NOT NULL) AS modules""")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per readings column (NaN counted as missing)."""
    return profile.null_counts(Tables(spark, data_dir).readings, READING_COLUMNS)


NULL_COUNTS_SQL = with_ctes(READINGS_CTE.replace("    received_at,\n", "    reactivePowerLeading, accumActiveEnergy, frequency, rtuId, alarm, received_at,\n")
                            .replace("    reactivePowerLeading, accumActiveEnergy, frequency,",
                                     "    CASE WHEN isnan(reactivePowerLeading) THEN NULL ELSE reactivePowerLeading END AS reactivePowerLeading,"
                                     " CASE WHEN isnan(accumActiveEnergy) THEN NULL ELSE accumActiveEnergy END AS accumActiveEnergy,"
                                     " CASE WHEN isnan(frequency) THEN NULL ELSE frequency END AS frequency,"),
                            "\nUNION ALL ".join(
                                f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM r"
                                for c in READING_COLUMNS))


def operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each running-flag value, most common first."""
    return profile.value_counts(Tables(spark, data_dir).readings, "operation").select(
        "operation", "n", "rank")


OPERATION_COUNTS_SQL = """
SELECT operation, count(*) AS n,
  CAST(row_number() OVER (ORDER BY count(*) DESC, operation) AS INTEGER) AS rank
FROM readings WHERE operation IS NOT NULL GROUP BY operation"""


def power_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of raw active power with exact interpolated quartiles."""
    return profile.describe(Tables(spark, data_dir).readings, "activePower")


POWER_DESCRIBE_SQL = with_ctes(READINGS_CTE, """
SELECT count(activePower) AS count, avg(activePower) AS mean, stddev_samp(activePower) AS std,
  min(activePower) AS min, quantile_cont(activePower, 0.25) AS p25,
  quantile_cont(activePower, 0.5) AS p50, quantile_cont(activePower, 0.75) AS p75,
  max(activePower) AS max FROM r""")


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw active power statistics per meter, highest mean first."""
    v = valid_readings(Tables(spark, data_dir).readings)
    return profile.series_stats(v, "module", "activePower").select(
        "module", "n", "mean", "std", "min", "max", "rank")


SERIES_STATS_SQL = with_ctes(READINGS_CTE, """
SELECT module, count(activePower) AS n, avg(activePower) AS mean, stddev_samp(activePower) AS std,
  min(activePower) AS min, max(activePower) AS max,
  CAST(row_number() OVER (ORDER BY avg(activePower) DESC NULLS LAST, module) AS INTEGER) AS rank
FROM valid GROUP BY module""")


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean site total by hour of day, weekday and weekend flag."""
    s = site_hourly(Tables(spark, data_dir))
    return profile.calendar_profile(s, ["site"]).select(
        "site", "dimension", "bucket", "mean_pow", "n_hours")


CALENDAR_PROFILE_SQL = with_ctes(SITE_HOURLY_CTE, """
SELECT site, 'hour' AS dimension, CAST(hour(dt) AS INTEGER) AS bucket, avg(hourly_pow) AS mean_pow,
  count(*) AS n_hours FROM sh GROUP BY 1, 2, 3
UNION ALL
SELECT site, 'dow', CAST(isodow(dt) - 1 AS INTEGER), avg(hourly_pow), count(*) FROM sh GROUP BY 1, 2, 3
UNION ALL
SELECT site, 'is_weekend', CAST(isodow(dt) >= 6 AS INTEGER), avg(hourly_pow), count(*) FROM sh
GROUP BY 1, 2, 3""")


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday by hour-of-day table of the mean site total."""
    return profile.weekday_hour_pivot(site_hourly(Tables(spark, data_dir)), ["site"])


WEEKDAY_HOUR_PIVOT_SQL = with_ctes(SITE_HOURLY_CTE, "SELECT site, CAST(isodow(dt) - 1 AS INTEGER) AS dow, "
                                   + ", ".join(f"avg(CASE WHEN hour(dt) = {h} THEN hourly_pow END) AS h{h:02d}"
                                               for h in range(24))
                                   + " FROM sh GROUP BY 1, 2")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the eleven electrical channels."""
    return profile.correlation_matrix(Tables(spark, data_dir).readings, ELECTRICAL_CHANNELS)


CORRELATION_MATRIX_SQL = with_ctes(READINGS_CTE, "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN greatest(-1.0, least(1.0, corr({b}, {a}))) END AS corr, "
    f"CAST(regr_count({b}, {a}) AS BIGINT) AS n FROM r"
    for a in ELECTRICAL_CHANNELS for b in ELECTRICAL_CHANNELS))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels ranked by signed correlation with active power."""
    return profile.target_correlations(Tables(spark, data_dir).readings, ELECTRICAL_CHANNELS,
                                       "activePower")


TARGET_CORRELATIONS_SQL = with_ctes(READINGS_CTE, ", c AS (" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS channel, CASE WHEN regr_count(activePower, {a}) >= 2 AND regr_sxx(activePower, {a}) > 0 "
    f"AND regr_syy(activePower, {a}) > 0 THEN greatest(-1.0, least(1.0, corr(activePower, {a}))) END AS corr FROM r"
    for a in ELECTRICAL_CHANNELS) + """)
SELECT channel, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, channel) AS INTEGER) AS rank
FROM c""")


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of each site total, lags 0-200, Bartlett band."""
    return autocorr.acf(site_hourly(Tables(spark, data_dir)), ["site"])


ACF_SQL = with_ctes(SITE_HOURLY_CTE, """
, x AS (SELECT site, hourly_pow - avg(hourly_pow) OVER (PARTITION BY site) AS d,
          row_number() OVER (PARTITION BY site ORDER BY dt) AS i,
          count(*) OVER (PARTITION BY site) AS n FROM sh),
s AS (SELECT a.site, k AS lag, a.n, sum(a.d * b.d) AS s FROM x a, range(0, 201) t(k)
      JOIN x b ON b.site = a.site AND b.i = a.i - k WHERE k <= a.n - 1 GROUP BY 1, 2, 3),
ac AS (SELECT s.site, s.lag, s.n, CASE WHEN z.s <> 0 THEN s.s / z.s END AS acf
       FROM s JOIN s z ON z.site = s.site AND z.lag = 0)
SELECT site, CAST(lag AS INTEGER) AS lag, acf,
  CASE WHEN lag = 0 THEN 0.0 ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END)
    OVER (PARTITION BY site ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM ac""")


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation of each site total, lags 0-50."""
    return autocorr.pacf(site_hourly(Tables(spark, data_dir)), ["site"])


def actual_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly metered energy, bill and carbon per site."""
    s = site_hourly(Tables(spark, data_dir))
    m = s.groupBy("site", F.trunc(F.to_date("dt"), "month").alias("month")).agg(
        F.sum("hourly_pow").alias("energy_kwh"), F.count(F.lit(1)).alias("n_hours"))
    return m.select("site", "month", "energy_kwh",
                    (F.col("energy_kwh") * ENERGY_TARIFF_WON_PER_KWH).alias("bill_won"),
                    (F.col("energy_kwh") * CARBON_KG_PER_KWH).alias("carbon_kg"), "n_hours")


ACTUAL_ENERGY_COST_SQL = with_ctes(SITE_HOURLY_CTE, """
SELECT site, CAST(date_trunc('month', dt) AS DATE) AS month, sum(hourly_pow) AS energy_kwh,
  sum(hourly_pow) * 180 AS bill_won, sum(hourly_pow) * 0.424 AS carbon_kg, count(*) AS n_hours
FROM sh GROUP BY 1, 2""")


def meter_energy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered meter's monthly energy and its share of the site's metered energy.

    Energy is the sum of the meter's non-null hourly means (kWh); the site
    total is the sum over its meters, so shares of a site-month add up to 1.
    """
    t = Tables(spark, data_dir)
    hourly = rollup.registered(rollup.hourly_by_series(valid_readings(t.readings)), t.equipment)
    m = hourly.groupBy("site", "module", F.trunc(F.to_date("dt"), "month").alias("month")).agg(
        F.coalesce(F.sum("hourly_pow"), F.lit(0.0)).alias("energy_kwh"))
    site_total = F.sum("energy_kwh").over(Window.partitionBy("site", "month"))
    return m.select("site", "module", "month", "energy_kwh",
                    F.try_divide(F.col("energy_kwh"), site_total).alias("share"))


METER_ENERGY_SHARE_SQL = with_ctes(SITE_HOURLY_CTE, """
, me AS (SELECT e.site, mh.module, CAST(date_trunc('month', mh.dt) AS DATE) AS month,
           coalesce(sum(mh.hourly_pow), 0.0) AS energy_kwh
         FROM mh JOIN equipment e ON e.module = mh.module GROUP BY 1, 2, 3)
SELECT site, module, month, energy_kwh,
  CASE WHEN sum(energy_kwh) OVER (PARTITION BY site, month) = 0 THEN NULL
       ELSE energy_kwh / sum(energy_kwh) OVER (PARTITION BY site, month) END AS share
FROM me""")


def stopped_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive valid readings reporting the machine stopped, per meter,
    with their span, number of readings and the power drawn meanwhile."""
    return stretches.stopped_stretches(valid_readings(Tables(spark, data_dir).readings))


STOPPED_STRETCHES_SQL = with_ctes(READINGS_CTE, """
, o AS (
  SELECT module, dt, activePower, coalesce(operation = 0, false) AS s,
    lag(coalesce(operation = 0, false)) OVER w AS ps, row_number() OVER w AS rn
  FROM valid WINDOW w AS (PARTITION BY module ORDER BY dt, received_at, activePower NULLS FIRST)
), g AS (
  SELECT *, sum(CASE WHEN s AND NOT coalesce(ps, false) THEN 1 ELSE 0 END)
    OVER (PARTITION BY module ORDER BY rn) AS grp FROM o
)
SELECT module, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS n_readings,
  date_diff('second', min(dt), max(dt)) / 3600.0 AS duration_h, avg(activePower) AS mean_power,
  max(activePower) AS max_power
FROM g WHERE s GROUP BY module, grp""")


def rated_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered meter's hourly mean power against its nameplate rating.

    load = hourly mean kW / rated_kw for meters with a positive rating; per
    meter: hours with a mean, mean and peak load, and hours above rating.
    """
    t = Tables(spark, data_dir)
    reg = (t.equipment.where(F.col("rated_kw") > 0).select("module", "site", "rated_kw"))
    hourly = rollup.hourly_by_series(valid_readings(t.readings)).join(reg, "module", "inner")
    load = F.col("hourly_pow") / F.col("rated_kw")
    return hourly.groupBy("module", "site", "rated_kw").agg(
        F.count(load).alias("n_hours"), F.avg(load).alias("mean_load"), F.max(load).alias("max_load"),
        F.count_if(load > 1).alias("hours_over_rating"))


RATED_LOAD_FACTOR_SQL = with_ctes(MODULE_HOURLY_CTE, """
SELECT mh.module, e.site, e.rated_kw, count(hourly_pow / rated_kw) AS n_hours,
  avg(hourly_pow / rated_kw) AS mean_load, max(hourly_pow / rated_kw) AS max_load,
  count(*) FILTER (WHERE hourly_pow / rated_kw > 1) AS hours_over_rating
FROM mh JOIN equipment e ON e.module = mh.module WHERE e.rated_kw > 0 GROUP BY 1, 2, 3""")


LATE_AFTER_HOURS = 1.0


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late readings per meter and day, and how far they moved the hourly means.

    A reading is late when it arrived more than an hour after its local time.
    Per meter and day: readings, late readings, the largest delay in hours,
    and the largest change late readings made to an hourly mean (all
    readings against on-time readings only; null where an hour has no
    on-time value).
    """
    v = valid_readings(Tables(spark, data_dir).readings)
    delay = F.timestamp_diff("SECOND", F.col("dt"), F.col("received_at")) / 3600.0
    late = delay > LATE_AFTER_HOURS
    hours = v.groupBy("module", hour_start("dt").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"), F.max(delay).alias("max_delay"),
        F.avg("activePower").alias("mean_all"), F.avg(F.when(~late, F.col("activePower"))).alias("mean_on_time"))
    shift = F.abs(F.col("mean_all") - F.col("mean_on_time"))
    return hours.groupBy("module", F.to_date("hour").alias("date")).agg(
        F.sum("n").alias("n_readings"), F.sum("n_late").alias("n_late"),
        F.max("max_delay").alias("max_delay_h"), F.max(shift).alias("max_shift"))


LATE_ARRIVAL_PROFILE_SQL = with_ctes(READINGS_CTE, """
, h AS (
  SELECT module, date_trunc('hour', dt) AS hour, count(*) AS n,
    count(*) FILTER (WHERE date_diff('second', dt, received_at) / 3600.0 > 1) AS n_late,
    max(date_diff('second', dt, received_at) / 3600.0) AS max_delay,
    avg(activePower) AS mean_all,
    avg(CASE WHEN NOT (date_diff('second', dt, received_at) / 3600.0 > 1) THEN activePower END) AS mean_on_time
  FROM valid GROUP BY 1, 2
)
SELECT module, CAST(hour AS DATE) AS date, sum(n) AS n_readings, sum(n_late) AS n_late,
  max(max_delay) AS max_delay_h, max(abs(mean_all - mean_on_time)) AS max_shift
FROM h GROUP BY 1, 2""")


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    v = valid_readings(Tables(spark, data_dir).readings)
    return outliers.iqr_outliers(v, ["module"], "activePower")


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading against its meter's three-IQR fences."""
    return _flagged(spark, data_dir).select("module", "localtime", "activePower", "lower", "upper",
                                            "is_outlier")


_FENCES_CTE = READINGS_CTE + """,
q AS (SELECT module, quantile_cont(activePower, 0.25) AS q1, quantile_cont(activePower, 0.75) AS q3
      FROM valid GROUP BY module),
f AS (SELECT v.module, v.localtime, v.activePower, q.q1 - 3 * (q.q3 - q.q1) AS lower,
        q.q3 + 3 * (q.q3 - q.q1) AS upper FROM valid v LEFT JOIN q ON q.module = v.module)"""

IQR_OUTLIERS_SQL = with_ctes(_FENCES_CTE, """
SELECT module, localtime, activePower, lower, upper,
  NOT coalesce(activePower BETWEEN lower AND upper, false) AS is_outlier FROM f""")


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings and fence outliers per meter, zeros kept."""
    return outliers.outlier_counts(_flagged(spark, data_dir), ["module"])


IQR_OUTLIER_COUNTS_SQL = with_ctes(_FENCES_CTE, """
SELECT module, count(*) AS n_rows,
  count(*) FILTER (WHERE NOT coalesce(activePower BETWEEN lower AND upper, false)) AS n_outliers
FROM f GROUP BY module""")


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fence outlier counts per meter from sketch quartiles (rank error <= 1%)."""
    v = valid_readings(Tables(spark, data_dir).readings)
    return outliers.approx_iqr_outlier_counts(v, ["module"], "activePower", rank_error=0.01)


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles 5-95% of raw active power per meter (rank error <= 0.1%)."""
    v = valid_readings(Tables(spark, data_dir).readings)
    probs = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return approx_quantiles(v, ["module"], "activePower", probs, rank_error=0.001)
