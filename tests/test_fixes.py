"""Edge cases whose right result is known by hand; all rows are made up for the tests."""

import datetime

import numpy as np
import pytest

from meterflow.functions import parse_packed_time
from meterflow.operators import autocorr, outliers, profile, quantiles, trees
from meterflow.plans import forecasting
from meterflow.streaming import upsert


def test_time_with_a_final_newline_does_not_parse(spark):
    df = spark.createDataFrame([("20260105000406\n",), ("20260105000406",)], "t string")
    assert [r[0] is None for r in df.select(parse_packed_time("t")).collect()] == [True, False]


def test_constant_channel_has_no_correlation(spark):
    df = spark.createDataFrame([(230.3, float(i), None if i < 5 else 0.1) for i in range(50)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("b", "b")] == 1.0
    assert all(v is None for k, v in got.items() if k != ("b", "b"))


def test_constant_series_has_no_autocorrelation():
    assert np.isnan(autocorr.acf_values(np.full(40, 230.3), 5)).all()


def test_training_stops_at_the_first_full_patience():
    curve = [10.0, 9.0, 8.0, 7.0, 6.0] + [6.5] * 50
    assert trees.stops(curve, 50) and not trees.stops(curve[:-1], 50) and not trees.stops(curve, None)


def test_quartiles_of_mostly_tied_values(spark):
    values = [0.0] * 900 + [float(i) for i in range(1, 101)]
    df = spark.createDataFrame([("m", v) for v in values], "module string, p double")
    row = quantiles.exact_quantiles(df, ["module"], "p", {"q1": 0.25, "q9": 0.95}).first()
    assert (row["q1"], row["q9"]) == (np.quantile(values, 0.25), pytest.approx(np.quantile(values, 0.95)))


def test_busy_meter_is_spread_over_tasks(spark):
    df = spark.range(4000).selectExpr("'m' AS module", "cast(id AS double) AS p")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        flagged = outliers.iqr_outliers(df, ["module"], "p")
        sizes = flagged.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 4000 and max(sizes) < 3000


def test_readings_after_an_open_ended_run_are_merged(spark, tmp_path):
    day = datetime.datetime(2026, 1, 5)

    def readings(*rows):
        return spark.createDataFrame([("F0000-CMP01", f"202601050{h}0000", p, day + datetime.timedelta(hours=r)) for h, p, r in rows],
                                     "module string, localtime string, activePower double, received_at timestamp_ntz")
    store = str(tmp_path / "store")
    assert upsert.merge_increment(readings((0, 1.0, 1)), store, None)
    later = readings((0, 1.0, 1), (0, 3.0, 2), (1, 5.0, 3))
    assert upsert.merge_increment(later, store, None)
    assert not upsert.merge_increment(later, store, None)
    assert sorted(r["hourly_pow"] for r in upsert.current_table(spark, store).collect()) == [2.0, 5.0]


def test_backtest_before_a_cutoff(spark, sf01, monkeypatch):
    monkeypatch.setattr(forecasting, "LONG", trees.BoostSettings(n_estimators=6))
    monkeypatch.setattr(forecasting, "PATIENCE", 3)
    cutoff = datetime.datetime(2026, 1, 20)
    trained = forecasting.holdout_train(spark, sf01, cutoff).first()
    tested = forecasting.holdout_backtest(spark, sf01, cutoff).first()
    assert trained["n_train"] > 0 and tested["n_holdout"] == trained["n_holdout"]
    assert tested["RMSE"] == pytest.approx(trained["holdout_rmse"], rel=1e-9)
    assert forecasting.score_holdout(spark, sf01, cutoff).count() == trained["n_holdout"]
    other = forecasting.holdout_train(spark, sf01, datetime.datetime(2026, 1, 18)).first()
    assert other["n_train"] < trained["n_train"]
    assert forecasting.forecast_accuracy_by_horizon(spark, sf01).count() > 0
