"""End-to-end batch jobs: the forecast run, the report refresh and the EDA profile."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import autocorr, outliers, profile, report, rollup
from meterflow.operators import features as feat
from meterflow.operators import forecaster as fc
from meterflow.operators.iforest import isolation_forest
from meterflow.operators.ranking import ranked_counts
from meterflow.operators.recursive import recursive_forecast
from meterflow.operators.zscore import rolling_zscore
from meterflow.plans import forecasting, io
from meterflow.plans.anomalies import FOREST_FEATURES, SERIES_MIN_ROWS
from meterflow.session import work_dir
from meterflow.sources import results, runlog
from meterflow.sources.versions import current_version
from meterflow.sources.readings import (
    ELECTRICAL_CHANNELS,
    READING_COLUMNS,
    drawing_while_stopped,
    is_valid,
    valid_readings,
    with_dt,
)
from meterflow.sources.tables import Tables, requested_hours

TARGET = feat.TARGET
FEATURES = feat.FEATURES


def forecast_run(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                 baseline: bool = False, trials: int = forecasting.N_TRIALS,
                 settings: fc.BoostSettings | None = None) -> DataFrame:
    """Readings to hourly series, features, a trained (``baseline``) or tuned forecaster,
    recursive site forecasts with energy, bill and carbon, and anomaly outputs.

    ``settings`` overrides the baseline forecaster's settings when ``baseline``
    is on.  Outputs, each in its own folder under ``output_dir``: the hourly meter
    series, the forecast CSV folders, the site and meter anomaly tables, the
    run log and the saved model.  Returns the forecast file rows.
    """
    out = output_dir or work_dir(spark, "forecast-run")
    t = Tables(spark, data_dir)
    # The hourly meter series feeds every branch: write it once and read it
    # back, so later stages restart from storage rather than from raw readings.
    hourly = results.write_table(rollup.hourly_by_series(valid_readings(t.readings)),
                                 os.path.join(out, "hourly_by_series"), cluster_by=["module", "dt"])
    site = rollup.hourly_site_total(hourly, t.equipment)
    ft = feat.feature_table(site, ["site"])

    log = os.path.join(out, "runs")
    run_id = runlog.new_run_id()
    if baseline:
        settings = settings or forecasting.BASELINE
        records = [{"run_id": run_id, "kind": "final", "params": settings.as_params(),
                    "features": FEATURES, "val_mae": None}]
    else:
        trial_settings, val, best = forecasting.tune(spark, data_dir, trials, features=ft)
        settings = trial_settings[best]
        records = forecasting.trial_records(trial_settings, val, best, run_id)
    model = forecasting.baseline_model(spark, data_dir, settings, features=ft).ensemble
    runlog.save_model(fc.model_frame(spark, model, FEATURES), os.path.join(out, "models"), run_id)
    runlog.log_runs(spark, log, records)

    forecast = recursive_forecast(site, requested_hours(t.horizon), model, ["site"])
    rows = forecasting.forecast_rows(forecast.select("site", "dt", TARGET))
    forecast_path = results.write_csv(rows, os.path.join(out, "forecast"), partition_by=["site"])

    site_scored = isolation_forest(rolling_zscore(ft.select("site", "dt", *FOREST_FEATURES), ["site"]),
                                   ["site"], FOREST_FEATURES)
    results.write_table(site_scored.select("site", "dt", "hourly_pow", "z_score", "zscore_anomaly",
                                           "iso_anomaly"), os.path.join(out, "anomaly_result"))
    mz = rolling_zscore(hourly, ["module"])
    lags = feat.row_lags(["module"], (1, 24))
    mz = mz.select("*", *[c.alias(n) for n, c in lags.items()],
                   feat.trailing(["module"], 24, "mean").alias("rolling_mean_24"))
    module_scored = isolation_forest(mz, ["module"], FOREST_FEATURES, min_rows=SERIES_MIN_ROWS)
    results.write_table(module_scored.select("module", "dt", "hourly_pow", "rolling_mean", "rolling_std",
                                             "z_score", "zscore_anomaly", "iso_anomaly"),
                        os.path.join(out, "anomaly_per_equipment"), cluster_by=["module", "dt"])
    return results.read_forecast_files(spark, forecast_path)


def anomaly_report_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the monitoring report from stored forecast and anomaly tables.

    The stored tables are produced first (seasonal-profile forecast, site and
    meter anomaly tables), then the report is computed from storage alone:
    headline figures per site, the surge/drop matrix, the meter ranking and
    the anomaly list, as one long table ``(section, key, item, value)``.
    """
    out = output_dir or work_dir(spark, "report")
    io.write_forecast(spark, data_dir, out)
    io.write_anomalies(spark, data_dir, out)
    io.write_series_anomalies(spark, data_dir, out)

    fcst = results.read_forecast_files(spark, current_version(spark, os.path.join(out, "forecast")))
    site = results.read_current(spark, os.path.join(out, "anomaly_result"))
    meters = results.read_current(spark, os.path.join(out, "anomaly_per_equipment"))

    totals = fcst.groupBy("site").agg(F.first("agg_pow").alias("energy_kwh"),
                                      F.first("may_bill").alias("bill"), F.first("may_carbon").alias("carbon"))
    counts = site.groupBy("site").agg(F.count_if("zscore_anomaly").cast("double").alias("anomaly_count"))
    kpi = totals.join(counts, "site", "full").select(
        "site", F.col("energy_kwh"), (F.col("bill") / 1e8).alias("bill_100m_won"),
        (F.col("carbon") / 1e4).alias("carbon_10k_kg"), F.coalesce("anomaly_count", F.lit(0.0)).alias("anomaly_count"))
    kpi_long = kpi.select(F.lit("kpi").alias("section"), F.col("site").alias("key"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
        for c in ("energy_kwh", "bill_100m_won", "carbon_10k_kg", "anomaly_count")])).alias("_v")
    ).select("section", "key", "_v.*")

    matrix = report.anomaly_matrix(site, ["site"])
    matrix_long = matrix.select(F.lit("matrix").alias("section"),
                                F.concat_ws("|", "site", "direction").alias("key"), F.explode(F.array(*[
                                    F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
                                    for c in ("zscore", "forest", "both")])).alias("_v")
                                ).select("section", "key", "_v.*")
    ranking = ranked_counts(meters).select(
        F.lit("module_rank").alias("section"), F.col("module").alias("key"),
        F.lit("anomaly_count").alias("item"), F.col("anomaly_count").cast("double").alias("value"))
    listing = site.where("zscore_anomaly").select(
        F.lit("anomaly").alias("section"),
        F.concat_ws("|", "site", F.date_format("dt", "yyyy-MM-dd HH:mm:ss")).alias("key"),
        F.lit("z_score").alias("item"), F.col("z_score").alias("value"))
    return kpi_long.unionByName(matrix_long).unionByName(ranking).unionByName(listing)


def eda_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory profile of the readings as one long table ``(section, key, item, value)``."""
    t = Tables(spark, data_dir)
    r = with_dt(t.readings)
    v = r.where(is_valid())
    site = rollup.hourly_site_total(rollup.hourly_by_series(v), t.equipment)

    def long(df: DataFrame, section: str, key_cols: list[str], items: list[str]) -> DataFrame:
        key = F.concat_ws("|", *[F.col(k).cast("string") for k in key_cols]) if key_cols else F.lit("")
        return df.select(F.lit(section).alias("section"), key.alias("key"), F.explode(F.array(*[
            F.struct(F.lit(i).alias("item"), F.col(i).cast("double").alias("value")) for i in items
        ])).alias("_v")).select("section", "key", "_v.*")

    overview = profile.dataset_overview(r, is_valid())
    parts = [
        long(overview, "overview", [], ["n_rows", "n_valid", "n_modules"]),
        long(profile.null_counts(t.readings, READING_COLUMNS), "nulls", ["column_name"], ["null_count"]),
        long(profile.value_counts(t.readings, "operation"), "operation", ["operation"], ["n"]),
        long(profile.describe(t.readings, "activePower"), "power", [],
             ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        long(profile.calendar_profile(site, ["site"]), "calendar", ["site", "dimension", "bucket"],
             ["mean_pow", "n_hours"]),
        long(autocorr.acf(site, ["site"]), "acf", ["site", "lag"], ["acf", "band"]),
        long(profile.series_stats(v, "module", "activePower"), "module_stats", ["module"],
             ["n", "mean", "std", "min", "max"]),
        long(outliers.outlier_counts(outliers.iqr_outliers(v, ["module"], "activePower"), ["module"]),
             "iqr_outliers", ["module"], ["n_rows", "n_outliers"]),
        long(profile.target_correlations(t.readings, ELECTRICAL_CHANNELS, "activePower"),
             "correlation", ["channel"], ["corr"]),
        long(t.raw_readings.where(drawing_while_stopped()).agg(
            F.count(F.lit(1)).alias("n")), "idle", [], ["n"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
