"""Every job that plain SQL can state is compared with DuckDB over the same tables."""

import os

import pytest

from meterflow.plans import energy, forecasting, io, profile, review, series, streams
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (series.hourly_by_series, series.HOURLY_BY_SERIES_SQL),
    (series.hourly_site_total, series.HOURLY_SITE_TOTAL_SQL),
    (series.hourly_multichannel, series.HOURLY_MULTICHANNEL_SQL),
    (series.cyclical_features, series.CYCLICAL_FEATURES_SQL),
    (series.lag_features, series.LAG_FEATURES_SQL),
    (series.rolling_features, series.ROLLING_FEATURES_SQL),
    (series.feature_table, series.FEATURE_TABLE_SQL),
    (series.series_features, series.SERIES_FEATURES_SQL),
    (series.time_lags, series.TIME_LAGS_SQL),
    (series.forecast_state, series.FORECAST_STATE_SQL),
    (series.time_split, series.TIME_SPLIT_SQL),
    (series.time_series_folds, series.TIME_SERIES_FOLDS_SQL),
    (series.forecast_horizon, series.FORECAST_HORIZON_SQL),
    (series.read_horizon, series.READ_HORIZON_SQL),
    (series.zscore_by_series, series.ZSCORE_BY_SERIES_SQL),
    (series.anomaly_counts, series.ANOMALY_COUNTS_SQL),
    (series.top_anomalous_series, series.TOP_ANOMALOUS_SERIES_SQL),
    (series.series_timeline, series.SERIES_TIMELINE_SQL),
    (series.zscore_total, series.ZSCORE_TOTAL_SQL),
    (series.zscore_direction, series.ZSCORE_DIRECTION_SQL),
    (series.anomaly_list, series.ANOMALY_LIST_SQL),
    (profile.parse_readings, profile.PARSE_READINGS_SQL),
    (profile.calendar_features, profile.CALENDAR_FEATURES_SQL),
    (profile.complete_readings, profile.COMPLETE_READINGS_SQL),
    (profile.idle_consumption, profile.IDLE_CONSUMPTION_SQL),
    (profile.stopped_stretches, profile.STOPPED_STRETCHES_SQL),
    (profile.dataset_overview, profile.DATASET_OVERVIEW_SQL),
    (profile.null_counts, profile.NULL_COUNTS_SQL),
    (profile.operation_counts, profile.OPERATION_COUNTS_SQL),
    (profile.power_describe, profile.POWER_DESCRIBE_SQL),
    (profile.series_stats, profile.SERIES_STATS_SQL),
    (profile.calendar_profile, profile.CALENDAR_PROFILE_SQL),
    (profile.weekday_hour_pivot, profile.WEEKDAY_HOUR_PIVOT_SQL),
    (profile.correlation_matrix, profile.CORRELATION_MATRIX_SQL),
    (profile.target_correlations, profile.TARGET_CORRELATIONS_SQL),
    (profile.acf, profile.ACF_SQL),
    (profile.actual_energy_cost, profile.ACTUAL_ENERGY_COST_SQL),
    (profile.meter_energy_share, profile.METER_ENERGY_SHARE_SQL),
    (profile.rated_load_factor, profile.RATED_LOAD_FACTOR_SQL),
    (profile.late_arrival_profile, profile.LATE_ARRIVAL_PROFILE_SQL),
    (profile.iqr_outliers, profile.IQR_OUTLIERS_SQL),
    (profile.iqr_outlier_counts, profile.IQR_OUTLIER_COUNTS_SQL),
    (energy.meter_baseline_drift, energy.METER_BASELINE_DRIFT_SQL),
    (energy.peak_demand, energy.PEAK_DEMAND_SQL),
    (energy.energy_counter_check, energy.ENERGY_COUNTER_CHECK_SQL),
    (energy.repaired_site_total, energy.REPAIRED_SITE_TOTAL_SQL),
    (review.anomaly_causes, review.ANOMALY_CAUSES_SQL),
    (review.anomaly_changes, review.ANOMALY_CHANGES_SQL),
    (io.latest_readings, io.LATEST_READINGS_SQL),
    (forecasting.forecast_metrics, forecasting.FORECAST_METRICS_SQL),
    (forecasting.forecast_totals, forecasting.FORECAST_TOTALS_SQL),
    (forecasting.forecast_range, forecasting.FORECAST_RANGE_SQL),
    (forecasting.kpi_summary, forecasting.KPI_SUMMARY_SQL),
    (io.reading_quarantine, io.QUARANTINE_SQL),
    (io.ingest_readings, io.INGEST_READINGS_SQL),
    (io.write_forecast, io.WRITE_FORECAST_SQL),
    (io.read_results, series.ZSCORE_BY_SERIES_SQL),
    (streams.hourly_stream_rollup, series.HOURLY_BY_SERIES_SQL),
    (streams.hourly_series_upsert, series.HOURLY_BY_SERIES_SQL),
    (streams.stream_outages, streams.STREAM_OUTAGES_SQL),
    (streams.stream_idle_alerts, profile.IDLE_CONSUMPTION_SQL),
    (streams.stream_zscore_alerts, series.STREAM_ZSCORE_ALERTS_SQL),
]

ORDERED = {"anomaly_list", "series_timeline"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder, ordered=job.__name__ in ORDERED)
