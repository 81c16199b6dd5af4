"""Forecasting jobs: training, backtests, tuning, recursive forecasts and costing.

Fits are the expensive part, so a fitted model is shared between jobs of the
same application that ask for the same settings on the same, unchanged data.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators import baselines, rollup
from meterflow.operators import features as feat
from meterflow.operators import forecaster as fc
from meterflow.operators.recursive import recursive_forecast as recursive
from meterflow.plans.series import site_features, site_hourly
from meterflow.plans.sqlparts import SITE_FEATURES_CTE, SITE_HOURLY_CTE, SITE_ZSCORE_CTE, with_ctes
from meterflow.session import folder_state, work_dir
from meterflow.sources import runlog
from meterflow.sources.readings import valid_readings
from meterflow.sources.tables import Tables, requested_hours

TARGET = feat.TARGET
FEATURES = feat.FEATURES
BASELINE = fc.BoostSettings()
LONG = replace(BASELINE, n_estimators=1000)  # stopped early
PATIENCE = 50
N_TRIALS = 10
FOLDS = 3

_FITS: dict[tuple, object] = {}


def _memo(spark: SparkSession, key: tuple, make):
    """``make()``, or its earlier result for the same key; ``key[1]`` is the data folder."""
    state = [folder_state(spark, Tables(spark, key[1]).path(t)) for t in ("readings", "equipment")]
    full = (spark.sparkContext.applicationId, *state, *key)
    if full not in _FITS:
        _FITS[full] = make()
    return _FITS[full]


# ---------------------------------------------------------------- shared fits

def baseline_model(spark: SparkSession, data_dir: str, settings: fc.BoostSettings = BASELINE,
                   features: DataFrame | None = None) -> fc.Boosted:
    """The forecaster fitted on all site feature rows (shared within the application).

    ``features`` may pass the feature rows of ``data_dir`` when the caller has
    them already (for example from a stored hourly table), saving a raw scan.
    """
    def make():
        ft = features if features is not None else site_features(Tables(spark, data_dir))
        return fc.fit(ft, FEATURES, TARGET, settings)
    return _memo(spark, ("baseline", data_dir, settings), make)


def split_rows(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    t = Tables(spark, data_dir)
    if cutoff is None:
        cutoff = feat.default_cutoff(site_hourly(t))
    return feat.time_split(site_features(t), cutoff)


def holdout_fit(spark: SparkSession, data_dir: str, cutoff=None) -> fc.Boosted:
    """Early-stopped fit on 'train' rows, measured on 'holdout' rows (shared)."""
    def make():
        return fc.fit(split_rows(spark, data_dir, cutoff), FEATURES, TARGET, LONG, F.col("split") == "holdout", PATIENCE)
    return _memo(spark, ("holdout", data_dir, str(cutoff)), make)


# ---------------------------------------------------------------- training jobs

def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline forecaster (500 trees, rate 0.05, 31 leaves, seed 42) on all
    feature rows; returns its size and training error."""
    model = baseline_model(spark, data_dir)
    scored = fc.predict_frame(site_features(Tables(spark, data_dir)).select(TARGET, *FEATURES), model.ensemble, FEATURES)
    error = scored.agg(F.sqrt(F.avg(F.pow(F.col(TARGET) - F.col("predicted"), F.lit(2))))).first()[0]
    return spark.createDataFrame([(model.n_train, model.ensemble.n_trees, error)],
                                 "n_train bigint, n_trees int, train_rmse double")


def holdout_train(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Early-stopped fit (up to 1,000 rounds, patience 50) on the rows before ``cutoff``
    (default: the last site hour minus 720 hours)."""
    fitted = holdout_fit(spark, data_dir, cutoff)
    return spark.createDataFrame([(fitted.n_train, fitted.n_valid, fitted.best_round, fitted.best_rmse)],
                                 "n_train bigint, n_holdout bigint, best_round int, holdout_rmse double")


def _holdout_predictions(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    fitted = holdout_fit(spark, data_dir, cutoff)
    hold = split_rows(spark, data_dir, cutoff).where(F.col("split") == "holdout")
    return fc.predict_frame(hold.select("site", "dt", TARGET, *FEATURES), fitted.ensemble, FEATURES,
                            n_trees=fitted.best_round)


def score_holdout(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """One-step holdout predictions of the early-stopped model from true lags."""
    p = _holdout_predictions(spark, data_dir, cutoff)
    return p.select("site", "dt", F.col(TARGET).alias("actual"), "predicted")


def holdout_backtest(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Holdout MAE, RMSE and SMAPE of the early-stopped forecaster trained before ``cutoff``."""
    fitted = holdout_fit(spark, data_dir, cutoff)
    p = _holdout_predictions(spark, data_dir, cutoff).withColumn("model", F.lit("gbt_holdout"))
    m = baselines.accuracy(p, ["model"], TARGET, "predicted")
    return m.select("model", F.col("n").alias("n_holdout"),
                    F.lit(fitted.best_round).alias("best_round"), "MAE", "RMSE", "SMAPE")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive (value 24 rows back) accuracy on each site's holdout rows."""
    hold = split_rows(spark, data_dir).where(F.col("split") == "holdout")
    m = baselines.accuracy(hold, ["site"], TARGET, "lag_24")
    return m.select("site", F.lit("seasonal_naive_24").alias("model"), "n", "MAE", "RMSE", "SMAPE")


FORECAST_METRICS_SQL = with_ctes(SITE_FEATURES_CTE, """
, h AS (SELECT * FROM ft WHERE dt >= (SELECT max(dt) FROM sh) - INTERVAL 720 HOUR)
SELECT site, 'seasonal_naive_24' AS model, count(*) AS n, avg(abs(lag_24 - hourly_pow)) AS MAE,
  sqrt(avg((lag_24 - hourly_pow) * (lag_24 - hourly_pow))) AS RMSE,
  CASE WHEN count(*) FILTER (WHERE abs(lag_24) + abs(hourly_pow) = 0) > 0 THEN NULL
       ELSE 100 * avg(2 * abs(lag_24 - hourly_pow) / (abs(lag_24) + abs(hourly_pow))) END AS SMAPE
FROM h GROUP BY site""")


def fold_rows(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Feature rows of each validation fold, as parts to fit models on."""
    ft = features if features is not None else site_features(Tables(spark, data_dir))
    return feat.time_series_folds(ft, ["site"]).withColumns({"part": F.col("fold"), "held": F.col("role") == "valid"})


def cv_folds(spark: SparkSession, data_dir: str) -> list[fc.Boosted]:
    """The baseline settings fitted on each fold (shared)."""
    def make():
        jobs = [fc.Job(BASELINE, fold) for fold in range(FOLDS)]
        return fc.fit_models(fold_rows(spark, data_dir), FEATURES, TARGET, jobs, with_trees=False)
    return _memo(spark, ("cv", data_dir), make)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold time-ordered CV MAE of the baseline settings (no early stopping)."""
    folds = cv_folds(spark, data_dir)
    mean = sum(f.absolute[-1] for f in folds) / len(folds)
    return spark.createDataFrame([(i, f.n_train, f.n_valid, f.absolute[-1], mean) for i, f in enumerate(folds)],
                                 "fold int, n_train bigint, n_valid bigint, mae double, cv_mae double")


def tune(spark: SparkSession, data_dir: str, n_trials: int = N_TRIALS, seed: int = 42,
         features: DataFrame | None = None) -> tuple[list[fc.BoostSettings], dict[int, float], int]:
    """Seeded random search: the trials, their validation MAE and the best one.

    All trials and folds are fitted at once.  ``features`` may pass the feature rows of
    ``data_dir`` if already at hand.
    """
    def make():
        trials = fc.draw_trials(n_trials, seed)
        jobs = [fc.Job(settings, fold, PATIENCE) for settings in trials for fold in range(FOLDS)]
        fits = fc.fit_models(fold_rows(spark, data_dir, features), FEATURES, TARGET, jobs, with_trees=False)
        val = {t: sum(f.best_mae for f in fits[FOLDS * t:FOLDS * (t + 1)]) / FOLDS for t in range(n_trials)}
        return trials, val, min(val, key=lambda t: (val[t], t))
    return _memo(spark, ("tune", data_dir, n_trials, seed), make)


def trial_records(trials: list[fc.BoostSettings], val: dict[int, float], best: int, run_id: str) -> list[dict]:
    """Run-log records of every trial and, under ``run_id``, of the best settings."""
    records = [{"run_id": runlog.new_run_id(), "parent_id": run_id, "kind": "trial",
                "params": {**s.as_params(), "trial": str(i)}, "features": FEATURES,
                "val_mae": float(val[i])} for i, s in enumerate(trials)]
    return [*records, {"run_id": run_id, "kind": "final", "params": trials[best].as_params(),
                       "features": FEATURES, "val_mae": float(val[best])}]


def tune_forecaster(spark: SparkSession, data_dir: str, n_trials: int = N_TRIALS,
                    out_dir: str | None = None) -> DataFrame:
    """Ten seeded trials of boosted-tree settings by CV MAE; the best is refit on all rows.

    Every trial and the best run are appended to the run log in ``out_dir``.
    """
    trials, val, best = tune(spark, data_dir, n_trials)
    tuned_model(spark, data_dir, n_trials)
    runlog.log_runs(spark, f"{out_dir or work_dir(spark, 'tuning')}/runs",
                    trial_records(trials, val, best, runlog.new_run_id()))
    rows = [(t, s.n_estimators, s.learning_rate, s.num_leaves, s.min_child_samples, s.subsample,
             s.colsample_bytree, float(val[t]), t == best) for t, s in enumerate(trials)]
    return spark.createDataFrame(rows, "trial int, n_estimators int, learning_rate double, num_leaves int, "
                                       "min_child_samples int, subsample double, colsample_bytree double, "
                                       "val_mae double, is_best boolean")


def tuned_model(spark: SparkSession, data_dir: str, n_trials: int = N_TRIALS) -> fc.Boosted:
    trials, _, best = tune(spark, data_dir, n_trials)
    return baseline_model(spark, data_dir, trials[best])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten features of the baseline forecaster by total split gain, as shares."""
    gains = baseline_model(spark, data_dir).ensemble.gains(len(FEATURES))
    total = gains.sum() or 1.0
    first = sorted(zip(-gains / total, FEATURES))[:10]
    return spark.createDataFrame([(name, float(-share), rank) for rank, (share, name) in enumerate(first, 1)],
                                 "feature string, importance double, rank int")


def compare_feature_sets(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Holdout accuracy of calendar+sensor features against the same with lags added."""
    t = Tables(spark, data_dir)
    mc = rollup.two_level_rollup(valid_readings(t.readings), t.equipment, rollup.MULTICHANNEL_SPEC)
    cols = feat.feature_columns(["site"])
    keep = ["hour", "hour_sin", "hour_cos", "lag_1", "lag_24", "lag_168", "rolling_mean_24",
            "rolling_std_24"]
    rows = mc.select("*", *[cols[c].alias(c) for c in keep])
    cutoff = cutoff or feat.default_cutoff(site_hourly(t))
    sensor = ["hour", "hour_sin", "hour_cos", "currentR", "currentS", "currentT", "reactivePowerLagging"]
    sets = {"calendar_sensor": sensor,
            "calendar_sensor_lag": sensor + ["lag_1", "lag_24", "lag_168", "rolling_mean_24",
                                             "rolling_std_24"]}

    out = None
    for name, chosen in sets.items():
        data = rows.dropna(subset=[TARGET, *chosen])
        held = F.col("dt") >= F.lit(cutoff).cast("timestamp_ntz")
        fitted = fc.fit(data, chosen, TARGET, LONG, held, PATIENCE)
        scored = fc.predict_frame(data.where(held).select(TARGET, *chosen), fitted.ensemble, chosen, n_trees=fitted.best_round)
        row = baselines.accuracy(scored.withColumn("model", F.lit(name)), ["model"], TARGET, "predicted")
        out = row if out is None else out.unionByName(row)
    return out.select("model", F.col("n").alias("n_holdout"), "MAE", "RMSE", "SMAPE")


# ---------------------------------------------------------------- forecasts

def site_requests(tables: Tables) -> DataFrame:
    return requested_hours(tables.horizon)


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-hour forecast of each site's requested hours, predictions fed back as history."""
    t = Tables(spark, data_dir)
    model = baseline_model(spark, data_dir)
    out = recursive(site_hourly(t), site_requests(t), model.ensemble, ["site"])
    return out.select("site", "dt", "step", TARGET)


def forecast_from_stored(spark: SparkSession, data_dir: str, models_dir: str, run: str | None = None) -> DataFrame:
    """Forecast the requested hours with a model of an earlier run; nothing is fitted.

    ``models_dir`` holds the run log and the models, as ``save_model`` and ``forecast_run`` write
    them.  ``run`` names the run; by default the one of least validation MAE is used.
    """
    run = runlog.best_stored_run(spark, f"{models_dir}/runs", run)
    model = fc.from_model_frame(runlog.load_model(spark, f"{models_dir}/models", run), FEATURES)
    t = Tables(spark, data_dir)
    out = recursive(site_hourly(t), site_requests(t), model, ["site"])
    return out.select("site", "dt", "step", TARGET, F.lit(run).alias("run"))


def middle(features: DataFrame):
    """The time halfway between the first and the last feature row."""
    first, last = features.agg(F.min("dt"), F.max("dt")).first()
    return first + (last - first) / 2 if first else None


def retrain_check(spark: SparkSession, data_dir: str, models_dir: str, cutoff=None, run: str | None = None) -> DataFrame:
    """How a stored model does, week by week, on the hours from ``cutoff`` on; nothing is fitted.

    ``cutoff`` is when the model's training rows ended (default: the middle of the history).  A week
    in which repeating the value of 24 rows before beats the model calls for retraining.
    """
    rows = site_features(Tables(spark, data_dir))
    cutoff = cutoff or middle(rows)
    before = F.col("dt") < F.lit(cutoff).cast("timestamp_ntz")
    if cutoff is None or rows.where(before).isEmpty():
        raise ValueError("no feature rows before the cutoff")
    run = runlog.best_stored_run(spark, f"{models_dir}/runs", run)
    model = fc.from_model_frame(runlog.load_model(spark, f"{models_dir}/models", run), FEATURES)
    scored = fc.predict_frame(rows.where(~before).select("site", "dt", TARGET, *FEATURES), model, FEATURES)
    week = F.date_sub(F.to_date("dt"), F.weekday("dt"))
    weeks = scored.groupBy("site", week.alias("week")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(F.abs(F.col("predicted") - F.col(TARGET))).alias("mae"),
        F.avg(F.abs(F.col("lag_24") - F.col(TARGET))).alias("naive_mae"))
    return weeks.withColumn("retrain", F.col("mae") > F.col("naive_mae"))


HORIZON_BUCKETS = [(1, 24, "1-24h"), (25, 168, "25-168h"), (169, 10**9, "169h+")]


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Backtest of the recursive forecast by how far ahead it looks.

    The early-stopped model (trained before ``cutoff``, by default where the last quarter of
    the history begins) forecasts every
    observed site hour from ``cutoff`` on, recursively and from history
    before the cutoff only, as it would in production; the seasonal-profile
    baseline forecasts the same hours.  Returns MAE, RMSE and SMAPE per site,
    model and horizon bucket (1-24 h, 25-168 h, 169 h and more ahead).
    """
    t = Tables(spark, data_dir)
    site = site_hourly(t)
    if cutoff is None:
        first, last = site.agg(F.min("dt"), F.max("dt")).first()
        cutoff = last - (last - first) / 4
    fitted = holdout_fit(spark, data_dir, cutoff)
    before = site.where(F.col("dt") < F.lit(cutoff).cast("timestamp_ntz"))
    after = site.where(F.col("dt") >= F.lit(cutoff).cast("timestamp_ntz"))
    asked = after.select("site", "dt")
    gbt = (recursive(before, asked, fitted.ensemble.prefix(fitted.best_round), ["site"])
           .withColumn("model", F.lit("gbt_recursive")))
    steps = gbt.select("site", "dt", "step")
    base = (baselines.hour_profile_forecast(before, asked, ["site"]).join(steps, ["site", "dt"], "inner")
            .withColumn("model", F.lit("seasonal_profile")))
    both = gbt.unionByName(base.select(*gbt.columns))
    bucket = None
    for lo, hi, name in HORIZON_BUCKETS:
        cond = F.col("step").between(lo, hi)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    scored = (both.withColumnRenamed(TARGET, "predicted")
              .join(after.select("site", "dt", F.col(TARGET).alias("actual")), ["site", "dt"], "inner")
              .withColumn("horizon", bucket))
    m = baselines.accuracy(scored, ["site", "model", "horizon"], "actual", "predicted")
    return m.select("site", "model", "horizon", "n", "MAE", "RMSE", "SMAPE")


def profile_forecast(tables: Tables) -> DataFrame:
    """Seasonal-profile forecast of the requested hours (mean of the same hour of day)."""
    return baselines.hour_profile_forecast(site_hourly(tables), site_requests(tables), ["site"])


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, bill and carbon of each site's seasonal-profile forecast."""
    return baselines.forecast_totals(profile_forecast(Tables(spark, data_dir)), ["site"])


_PROFILE_PART = """,
req AS (SELECT DISTINCT site, try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS dt FROM horizon
        WHERE regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
prof AS (SELECT site, hour(dt) AS hr, avg(hourly_pow) AS hourly_pow FROM sh GROUP BY 1, 2),
pf AS (SELECT req.site, req.dt, prof.hourly_pow FROM req JOIN prof ON prof.site = req.site
       AND prof.hr = hour(req.dt)),
tot AS (SELECT site, count(*) AS n_hours, sum(hourly_pow) AS agg_pow, sum(hourly_pow) * 180 AS bill_won,
        sum(hourly_pow) * 0.424 AS carbon_kg FROM pf GROUP BY site)"""
_PROFILE_CTE = SITE_HOURLY_CTE + _PROFILE_PART

FORECAST_TOTALS_SQL = with_ctes(_PROFILE_CTE, "SELECT site, n_hours, agg_pow, bill_won, carbon_kg FROM tot")


def forecast_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum and maximum of each site's seasonal-profile forecast."""
    f = profile_forecast(Tables(spark, data_dir))
    return f.groupBy("site").agg(F.count(F.lit(1)).alias("n_hours"), F.min(TARGET).alias("min_pow"),
                                 F.max(TARGET).alias("max_pow"))


FORECAST_RANGE_SQL = with_ctes(_PROFILE_CTE, """
SELECT site, count(*) AS n_hours, min(hourly_pow) AS min_pow, max(hourly_pow) AS max_pow
FROM pf GROUP BY site""")


def forecast_rows(forecast: DataFrame, keys=("site",)) -> DataFrame:
    """Forecast file rows: formatted hour, value and the repeated site totals."""
    keys = list(keys)
    # A window, not a join with the totals: the forecast is computed once.
    energy = F.sum(TARGET).over(Window.partitionBy(*keys))
    return forecast.select(*keys, F.date_format("dt", "yyyy-MM-dd HH:mm:ss").alias("id"), TARGET,
                           energy.alias("agg_pow"), (energy * baselines.TARIFF_WON_PER_KWH).alias("may_bill"),
                           (energy * baselines.CARBON_KG_PER_KWH).alias("may_carbon"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per site: forecast energy, bill, carbon and z-score anomaly count."""
    from meterflow.plans.series import site_zscore
    t = Tables(spark, data_dir)
    totals = baselines.forecast_totals(profile_forecast(t), ["site"])
    counts = site_zscore(t).groupBy("site").agg(F.count_if("zscore_anomaly").alias("anomaly_count"))
    j = totals.join(counts, "site", "full")
    return j.select("site", F.col("agg_pow").alias("energy_kwh"),
                    (F.col("bill_won") / 1e8).alias("bill_100m_won"),
                    (F.col("carbon_kg") / 1e4).alias("carbon_10k_kg"),
                    F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("long").alias("anomaly_count"))


KPI_SUMMARY_SQL = with_ctes(SITE_ZSCORE_CTE + _PROFILE_PART + """,
zc AS (SELECT site, count(*) FILTER (WHERE zscore_anomaly) AS anomaly_count FROM szf GROUP BY site)""", """
SELECT coalesce(tot.site, zc.site) AS site, tot.agg_pow AS energy_kwh, tot.bill_won / 1e8 AS bill_100m_won,
  tot.carbon_kg / 1e4 AS carbon_10k_kg, coalesce(zc.anomaly_count, 0) AS anomaly_count
FROM tot FULL JOIN zc ON zc.site = tot.site""")
