"""Ingest, result-writing and model-storage jobs.

Jobs write under a fresh folder below the session's checkpoint root (a
shared folder on a cluster) and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators import baselines, rollup
from meterflow.operators import forecaster as fc
from meterflow.operators.demand import latest_versions
from meterflow.operators.features import FEATURES, TARGET, feature_table
from meterflow.operators.recursive import recursive_forecast
from meterflow.plans import forecasting
from meterflow.plans.anomalies import module_scored, site_scored
from meterflow.plans.series import module_hourly, module_zscore, site_features
from meterflow.plans.sqlparts import READINGS_CTE, with_ctes
from meterflow.session import work_dir
from meterflow.sources import readings as rd
from meterflow.sources import results, runlog
from meterflow.sources.tables import Tables, requested_hours

SITE_ANOMALY_COLUMNS = ["site", "dt", "hourly_pow", "z_score", "zscore_anomaly", "iso_anomaly"]
SERIES_ANOMALY_COLUMNS = ["module", "dt", "hourly_pow", "rolling_mean", "rolling_std", "z_score",
                          "zscore_anomaly", "iso_anomaly"]


def ingest_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw readings into a clean typed table (and a quarantine table)."""
    out = out_dir or work_dir(spark, "ingest")
    raw = Tables(spark, data_dir).raw_readings
    clean, _ = rd.ingest(raw, os.path.join(out, "readings_clean"), os.path.join(out, "readings_quarantine"))
    return clean


INGEST_READINGS_SQL = """
SELECT module, localtime,
  """ + ",\n  ".join(
    (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in rd.DOUBLE_COLUMNS else c)
    for c in rd.READING_COLUMNS[2:]) + """,
  try_strptime(localtime, '%Y%m%d%H%M%S') AS dt
FROM readings
WHERE module IS NOT NULL AND regexp_full_match(localtime, '[0-9]{14}')
  AND try_strptime(localtime, '%Y%m%d%H%M%S') IS NOT NULL"""


def latest_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean readings with re-sent ones resolved to their latest version."""
    out = os.path.join(out_dir or work_dir(spark, "latest"), "readings_latest")
    kept = latest_versions(rd.clean_readings(Tables(spark, data_dir).raw_readings))
    return results.write_table(kept, out, cluster_by=["module", "dt"]).select(
        "module", "dt", "activePower", "received_at", "n_versions", "n_values")


LATEST_READINGS_SQL = with_ctes(READINGS_CTE, """
, v AS (SELECT module, dt, activePower, received_at, row_number() OVER (PARTITION BY module, dt
          ORDER BY received_at DESC NULLS LAST, activePower DESC NULLS LAST) AS nth FROM valid),
n AS (SELECT module, dt, count(*) AS n_versions, count(DISTINCT activePower) AS n_values FROM valid GROUP BY 1, 2)
SELECT v.module, v.dt, activePower, received_at, n_versions, n_values
FROM v JOIN n ON n.module = v.module AND n.dt = v.dt WHERE nth = 1""")


def import_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load a headed CSV export into the clean and quarantine tables; hourly meter means of the clean one."""
    out = out_dir or work_dir(spark, "import")
    raw = rd.read_readings(spark, path, "csv", nan_as_null=False)
    clean, _ = rd.ingest(raw, os.path.join(out, "readings_clean"), os.path.join(out, "readings_quarantine"))
    return rollup.hourly_by_series(clean)


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that cannot be placed in a series or in time, as stored, with the reason."""
    return rd.quarantined_readings(Tables(spark, data_dir).raw_readings)


QUARANTINE_SQL = """
SELECT *, CASE WHEN module IS NULL THEN 'missing_module' ELSE 'bad_localtime' END AS reason
FROM readings
WHERE module IS NULL OR NOT coalesce(regexp_full_match(localtime, '[0-9]{14}'), false)
   OR try_strptime(localtime, '%Y%m%d%H%M%S') IS NULL"""


def write_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the seasonal-profile forecast file of each site as a headed CSV folder."""
    out = os.path.join(out_dir or work_dir(spark, "forecast"), "forecast")
    rows = forecasting.forecast_rows(forecasting.profile_forecast(Tables(spark, data_dir)))
    return results.read_forecast_files(spark, results.write_csv(rows, out, partition_by=["site"]))


WRITE_FORECAST_SQL = "WITH " + forecasting._PROFILE_CTE.strip() + """
SELECT pf.site, strftime(pf.dt, '%Y-%m-%d %H:%M:%S') AS id, pf.hourly_pow, tot.agg_pow,
  tot.bill_won AS may_bill, tot.carbon_kg AS may_carbon FROM pf JOIN tot ON tot.site = pf.site"""


def write_anomalies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write scored site hours with both detectors' flags as their own table."""
    out = os.path.join(out_dir or work_dir(spark, "anomalies"), "anomaly_result")
    scored = site_scored(Tables(spark, data_dir)).select(*SITE_ANOMALY_COLUMNS)
    return results.write_table(scored, out).select(*SITE_ANOMALY_COLUMNS)


def write_series_anomalies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-meter z-score result with the forest flag, clustered by meter."""
    out = os.path.join(out_dir or work_dir(spark, "series-anomalies"), "anomaly_per_equipment")
    scored = module_scored(Tables(spark, data_dir)).select(*SERIES_ANOMALY_COLUMNS)
    return results.write_table(scored, out, cluster_by=["module", "dt"]).select(*SERIES_ANOMALY_COLUMNS)


def read_results(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the per-meter z-score result as headed CSV, then read it back typed."""
    if path is None:
        base = os.path.join(work_dir(spark, "results"), "zscore_by_series")
        z = module_zscore(Tables(spark, data_dir)).select(*results.SERIES_ANOMALY_SCHEMA.names)
        path = results.write_csv(z, base)
    return results.read_series_anomalies(spark, path)


def store_model(spark: SparkSession, model: fc.TreeEnsemble, out: str, settings: fc.BoostSettings = forecasting.BASELINE) -> tuple[str, str]:
    """Log a run and store its model below ``out``; returns the run's id and the model's folder."""
    run_id = runlog.new_run_id()
    path = runlog.save_model(fc.model_frame(spark, model, FEATURES), os.path.join(out, "models"), run_id)
    runlog.log_runs(spark, os.path.join(out, "runs"), [{"run_id": run_id, "kind": "final", "params": settings.as_params(),
                                                        "features": FEATURES, "val_mae": None}])
    return run_id, path


def save_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the fitted forecaster with its run, reload it and score all feature rows with both."""
    out = out_dir or work_dir(spark, "models")
    model = forecasting.baseline_model(spark, data_dir).ensemble
    run_id, path = store_model(spark, model, out)
    loaded = fc.from_model_frame(runlog.load_model(spark, os.path.join(out, "models"), run_id), FEATURES)
    rows = fc.predict_frame(site_features(Tables(spark, data_dir)).select(*FEATURES), model, FEATURES, "fitted")
    both = fc.predict_frame(rows, loaded, FEATURES, "stored")
    return both.agg(F.lit(run_id).alias("run_id"), F.lit(path).alias("model_path"), F.lit(model.n_trees).alias("n_trees"),
                    F.count(F.lit(1)).alias("n_scored"), F.max(F.abs(F.col("fitted") - F.col("stored"))).alias("max_abs_diff"))


def meter_forecast_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast and price every registered meter's power over its site's requested hours, with one shared model.

    The run and its model are logged and stored, and the forecast becomes the current version of
    its table below ``out_dir``.
    """
    out = out_dir or work_dir(spark, "meter-forecast")
    t = Tables(spark, data_dir)
    history = module_hourly(t).where("hourly_pow IS NOT NULL").join(t.equipment.select("module"), "module", "left_semi")
    history = results.write_table(history, os.path.join(out, "history"), cluster_by=["module", "dt"])
    model = fc.fit(feature_table(history, ["module"]), FEATURES, TARGET, forecasting.BASELINE).ensemble
    store_model(spark, model, out)
    asked = requested_hours(t.horizon).join(t.equipment.select("site", "module"), "site").select("module", "dt")
    found = recursive_forecast(history, asked, model, ["module"])
    energy = F.sum(TARGET).over(Window.partitionBy("module"))
    rows = found.join(t.equipment.select("site", "module"), "module").select(
        "site", "module", "dt", TARGET, energy.alias("agg_pow"), (energy * baselines.TARIFF_WON_PER_KWH).alias("bill_won"),
        (energy * baselines.CARBON_KG_PER_KWH).alias("carbon_kg"))
    return results.write_table(rows, os.path.join(out, "meter_forecast"), cluster_by=["module", "dt"])


def run_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record the cross-validated baseline run and its folds in the run log, and return the log."""
    out = out_dir or work_dir(spark, "runlog")
    log = os.path.join(out, "runs")
    cv = forecasting.cross_validate(spark, data_dir).toPandas()
    parent = runlog.new_run_id()
    records = [{"run_id": parent, "kind": "run", "params": forecasting.BASELINE.as_params(),
                "features": FEATURES, "val_mae": float(cv["cv_mae"].iloc[0])}]
    for _, r in cv.iterrows():
        records.append({"run_id": runlog.new_run_id(), "parent_id": parent, "kind": "fold",
                        "params": {**forecasting.BASELINE.as_params(), "fold": str(int(r["fold"]))},
                        "features": FEATURES, "val_mae": float(r["mae"])})
    runlog.log_runs(spark, log, records)
    return runlog.read_runs(spark, log)
