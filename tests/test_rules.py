"""Hand-computed cases for the rules that are easy to get wrong."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.functions import parse_iso_time, parse_packed_time
from meterflow.operators import autocorr, outliers, profile, rollup, zscore
from meterflow.operators import features as feat
from meterflow.operators.quantiles import exact_quantiles
from meterflow.sources.readings import conform_readings, valid_readings

T0 = dt.datetime(2026, 1, 5)


def hours(n, start=T0):
    return [start + dt.timedelta(hours=i) for i in range(n)]


def series_df(spark, values, key="A", times=None):
    times = times or hours(len(values))
    return spark.createDataFrame([(key, t, None if v is None else float(v)) for t, v in zip(times, values)],
                                 "site string, dt timestamp_ntz, hourly_pow double")


def test_packed_time_parsing(spark):
    cases = ["20260105000406", "20260931000000", "2026010500040", "", None, "2026-01-05 00:04:06",
             "20261305000000", "20260105245959", "20260105235960", "20240229120000", "２０２６０１０５０００４０６"]
    rows = spark.createDataFrame([(c,) for c in cases], "s string").select(
        "s", parse_packed_time("s").alias("t")).collect()
    got = {r["s"]: r["t"] for r in rows}
    assert got["20260105000406"] == dt.datetime(2026, 1, 5, 0, 4, 6)
    assert got["20240229120000"] == dt.datetime(2024, 2, 29, 12, 0, 0)
    for bad in cases[1:9] + cases[10:]:
        assert got[bad] is None, bad


def test_iso_time_parsing(spark):
    rows = spark.createDataFrame([("2026-01-19 20:00:00",), ("2026-02-30 00:00:00",), ("2026-1-19 20:00:00",)],
                                 "s string").select(parse_iso_time("s").alias("t")).collect()
    assert [r["t"] for r in rows] == [dt.datetime(2026, 1, 19, 20), None, None]


def test_rollup_sum_of_means(spark):
    data = [("A", "20260105000000", 10.0), ("A", "20260105005955", 20.0), ("A", "20260105010000", 30.0),
            ("B", "20260105003000", 100.0), ("B", "20260105020000", None)]
    raw = spark.createDataFrame(data, "module string, localtime string, activePower double")
    hourly = rollup.hourly_by_series(valid_readings(conform_readings(raw)))
    got = {(r["module"], r["dt"].hour): r["hourly_pow"] for r in hourly.collect()}
    assert got == {("A", 0): 15.0, ("A", 1): 30.0, ("B", 0): 100.0, ("B", 2): None}
    eq = spark.createDataFrame([("A", "S"), ("B", "S")], "module string, site string")
    total = {r["dt"].hour: r["hourly_pow"] for r in rollup.hourly_site_total(hourly, eq).collect()}
    assert total == {0: 115.0, 1: 30.0, 2: 0.0}


def test_nan_is_null_and_required_columns(spark):
    raw = spark.createDataFrame([("A", "20260105000000", float("nan"))],
                                "module string, localtime string, activePower double")
    assert conform_readings(raw).first()["activePower"] is None
    with pytest.raises(ValueError):
        conform_readings(raw.drop("activePower"))


def test_feature_table_on_ramp(spark):
    ft = feat.feature_table(series_df(spark, range(200)), ["site"]).orderBy("dt").collect()
    assert len(ft) == 32
    first = ft[0]
    assert first["hourly_pow"] == 168 and first["lag_1"] == 167 and first["lag_24"] == 144
    assert first["lag_168"] == 0
    assert first["rolling_mean_24"] == pytest.approx(155.5)
    assert first["rolling_mean_168"] == pytest.approx(83.5)
    assert first["rolling_std_24"] == pytest.approx(7.0711, abs=1e-4)


def test_row_lags_and_time_lags_differ_on_gaps(spark):
    s = series_df(spark, [10, 20, 40], times=[T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=3)])
    rows = {r["dt"]: r for r in feat.lag_features(s, ["site"]).collect()}
    clock = {r["dt"]: r for r in feat.time_lags(s, ["site"]).collect()}
    at3 = T0 + dt.timedelta(hours=3)
    assert rows[at3]["lag_1"] == 20
    assert clock[at3]["lag_1h"] is None
    assert clock[T0 + dt.timedelta(hours=1)]["lag_1h"] == 10


@pytest.mark.parametrize("zeros,expected,flag", [(7, 2.4749, False), (8, 2.6667, True), (23, 4.6949, True)])
def test_zscore_bound(spark, zeros, expected, flag):
    z = zscore.rolling_zscore(series_df(spark, [0] * zeros + [1]), ["site"]).orderBy("dt").collect()
    assert z[-1]["z_score"] == pytest.approx(expected, abs=1e-4)
    assert z[-1]["zscore_anomaly"] is flag
    assert all(not r["zscore_anomaly"] for r in z[:-1])


def test_flat_series_gives_null_scores(spark):
    z = zscore.rolling_zscore(series_df(spark, [5.0] * 30), ["site"]).collect()
    assert all(r["z_score"] is None and r["zscore_anomaly"] is False for r in z)


def test_iqr_fences(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100, None]
    df = spark.createDataFrame([("A", None if v is None else float(v)) for v in vals], "module string, v double")
    out = outliers.iqr_outliers(df, ["module"], "v").collect()
    assert {r["lower"] for r in out} == {-9.0} and {r["upper"] for r in out} == {19.0}
    assert sorted((r["v"] is None, r["v"]) for r in out if r["is_outlier"]) == [(False, 100.0), (True, None)]


def test_exact_quantiles_match_numpy_with_brackets(spark):
    rng = np.random.default_rng(7)
    big = rng.normal(size=5000).round(3)
    small = rng.normal(size=7)
    rows = [("big", float(v)) for v in big] + [("small", float(v)) for v in small] + [("none", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    probs = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q99": 0.99}
    # A low sketch accuracy forces the bracket path on the big group and the fallback on tiny ones.
    for acc in (100, 100_000):
        got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", probs, accuracy=acc).collect()}
        assert set(got) == {"big", "small"}
        for key, arr in (("big", big), ("small", small)):
            for name, q in probs.items():
                assert got[key][name] == pytest.approx(float(np.quantile(arr, q)), abs=1e-12), (key, name, acc)
            assert got[key]["n"] == len(arr)


def test_describe_global_quantiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [3, 1, 2, 10, -1]] + [(None,)], "v double")
    r = profile.describe(df, "v").first()
    assert r["count"] == 5 and r["p50"] == 2.0 and r["p25"] == 1.0 and r["p75"] == 3.0
    assert r["std"] == pytest.approx(float(np.std([3, 1, 2, 10, -1], ddof=1)))
    empty = profile.describe(spark.createDataFrame([(None,)], "v double"), "v").collect()
    assert len(empty) == 1 and empty[0]["count"] == 0 and empty[0]["p50"] is None


def test_folds(spark):
    s = series_df(spark, range(10))
    f = feat.time_series_folds(s, ["site"]).collect()
    valid = sorted((r["fold"], r["pos"]) for r in f if r["role"] == "valid")
    assert valid == [(0, 4), (0, 5), (1, 6), (1, 7), (2, 8), (2, 9)]
    assert max(r["pos"] for r in f if r["fold"] == 0) == 5


def test_acf_pacf_small_series(spark):
    s = series_df(spark, [1, 2, 3, 4, 5])
    a = {r["lag"]: r for r in autocorr.acf(s, ["site"]).collect()}
    assert [round(a[k]["acf"], 10) for k in range(3)] == [1.0, 0.4, -0.1]
    assert a[0]["band"] == 0 and a[1]["band"] == pytest.approx(1.96 / math.sqrt(5))
    assert a[2]["band"] == pytest.approx(1.96 * math.sqrt((1 + 2 * 0.16) / 5))
    assert autocorr.durbin_levinson(np.array([1.0, 0.4, -0.1]))[2] == pytest.approx(-0.3095, abs=1e-4)


def test_pacf_matches_yule_walker(spark):
    rng = np.random.default_rng(3)
    x = np.cumsum(rng.normal(size=120)) + np.sin(np.arange(120) / 4)
    s = series_df(spark, x)
    p = {r["lag"]: r["pacf"] for r in autocorr.pacf(s, ["site"], max_lag=10).collect()}
    m = x.mean()
    d = x - m
    r = np.array([np.sum(d[k:] * d[:len(x) - k]) / np.sum(d * d) for k in range(11)])
    for k in range(1, 11):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[1:k + 1])
        assert p[k] == pytest.approx(phi[-1], abs=1e-9)
    assert max(p) == 10 and p[0] == 1.0


def test_pacf_constant_series_is_null(spark):
    p = autocorr.pacf(series_df(spark, [3.0] * 20), ["site"]).collect()
    assert p and all(r["pacf"] is None for r in p)


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, None)], "a double, b double, c double")
    m = {(r["col_a"], r["col_b"]): r for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert m[("a", "b")]["corr"] is None and m[("a", "a")]["corr"] == 1.0
    assert m[("a", "c")]["n"] == 2 and m[("a", "c")]["corr"] == pytest.approx(1.0)
    assert m[("a", "c")]["corr"] == m[("c", "a")]["corr"]


def test_forecast_horizon_law(spark):
    s = series_df(spark, range(5))
    h = feat.forecast_horizon(s, ["site"], n_hours=6).orderBy("step").collect()
    assert [r["step"] for r in h] == list(range(1, 7))
    assert h[0]["dt"] == T0 + dt.timedelta(hours=5)


def test_ranking_is_distributed_and_exact(spark):
    from meterflow.operators.ranking import rank_by
    rows = [(f"m{i:03d}", i % 7) for i in range(300)]
    df = spark.createDataFrame(rows, "module string, c int").repartition(6)
    ranked = rank_by(df, [F.col("c").desc(), F.col("module")]).collect()
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 301))
    assert [(r["module"], r["c"]) for r in got] == expect


def test_stopped_stretches_across_hour_blocks(spark):
    from meterflow.operators.stretches import stopped_stretches
    # Made-up readings for the test: minutes from 00:00 with their running flag.
    plan = [(0, 0), (20, 0), (50, 1), (70, 0), (100, 0), (130, 0), (170, 0), (200, 1),
            (230, None), (240, 0), (299, 0), (300, 1), (360, 0)]
    rows = [("M", T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m, seconds=5), float(m), op)
            for m, op in plan]
    rows += [("N", T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m, seconds=5), 1.0, 0)
             for m in range(0, 600, 45)]
    df = spark.createDataFrame(rows, "module string, dt timestamp_ntz, received_at timestamp_ntz, "
                                     "activePower double, operation int")
    got = sorted((r["module"], r["start_dt"], r["end_dt"], r["n_readings"])
                 for r in stopped_stretches(df).collect())
    want = []
    for key in ("M", "N"):
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], r[3]))
        run = []
        for r in seq + [(key, None, None, None, 1)]:
            if r[4] == 0:
                run.append(r)
            elif run:
                want.append((key, run[0][1], run[-1][1], len(run)))
                run = []
    assert got == sorted(want)
    assert len([w for w in want if w[0] == "M"]) == 4
