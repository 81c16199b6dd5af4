"""Faulty readings, forecasts per meter and the ageing of stored models."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from meterflow.operators import forecaster as fc
from meterflow.operators import rowforest
from meterflow.operators.features import FEATURES
from meterflow.plans import forecasting, io, series
from meterflow.sources.tables import Tables

CHANNELS = ["a", "b", "c"]


def made_up_readings():
    rng = np.random.default_rng(6)
    rows = [(m, k, *rng.normal(100, 2, 2).round(1).tolist(), 5.0) for m, n in (("M1", 900), ("M2", 300), ("M3", 9)) for k in range(n)]
    return rows + [("M1", 5000, 700.0, 900.0, 5.0), ("M1", 5000, 700.0, 900.0, 5.0), ("M2", 5001, -70.0, 40.0, 5.0)]


def test_unusual_readings_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(rowforest, "POOL", 300)
    rows = made_up_readings()
    make = lambda order: spark.createDataFrame([rows[k] for k in order], "module string, at long, a double, b double, c double")
    found = []
    for block, order, parts in ((10**6, range(len(rows)), 1), (100, np.random.default_rng(1).permutation(len(rows)), 7)):
        monkeypatch.setattr(rowforest, "BLOCK", block)
        found.append(rowforest.unusual_rows(make(order).repartition(parts), "module", CHANNELS, ["at"]).toPandas()
                     .sort_values(["module", "at", "a", "b"]).reset_index(drop=True))
    pd.testing.assert_frame_equal(*found)
    got, table = found[0], pd.DataFrame(rows, columns=["module", "at", *CHANNELS])
    assert (got["at"] == 5000).sum() == 2 and (got["at"] == 5001).sum() == 1 and set(got["module"]) == {"M1", "M2"}
    for module, part in got.groupby("module"):
        own = table[table["module"] == module]
        assert len(part) <= len(own) - 1 - int(0.99 * (len(own) - 1))
        off = (part[["a", "b"]] - own[["a", "b"]].mean()) / own[["a", "b"]].std()
        assert part["channel"].tolist() == off.abs().idxmax(axis=1).tolist()  # c never varies
        assert part["deviation"].tolist() == pytest.approx([off.loc[k, c] for k, c in part["channel"].items()])


def test_readings_are_moved_once_to_be_scored(spark, capsys):
    rows = spark.createDataFrame([("M1", k, float(k)) for k in range(20)], "module string, at long, a double")
    rowforest.score_rows(rows, "module", ["a"], ["at"]).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_ageing_of_a_stored_model(spark, sf01, tmp_path):
    rows = series.site_features(Tables(spark, sf01)).toPandas()
    with pytest.raises(Exception):
        forecasting.retrain_check(spark, sf01, str(tmp_path))  # nothing is stored
    cutoff = dt.datetime(2026, 1, 17, 5)
    old = series.site_features(Tables(spark, sf01)).where(f"dt < timestamp_ntz'{cutoff}'")
    model = fc.fit(old, FEATURES, "hourly_pow", fc.BoostSettings(n_estimators=30)).ensemble
    io.store_model(spark, model, str(tmp_path))
    got = forecasting.retrain_check(spark, sf01, str(tmp_path), cutoff).toPandas()
    later = rows[rows["dt"] >= cutoff].copy()
    later["week"] = (later["dt"] - pd.to_timedelta(later["dt"].dt.weekday, "D")).dt.date
    later["mae"] = np.abs(model.predict(later[FEATURES].to_numpy(float)) - later["hourly_pow"])
    later["naive_mae"] = (later["lag_24"] - later["hourly_pow"]).abs()
    want = later.groupby(["site", "week"]).agg(n_hours=("mae", "size"), mae=("mae", "mean"), naive_mae=("naive_mae", "mean")).reset_index()
    want["retrain"] = want["mae"] > want["naive_mae"]
    pd.testing.assert_frame_equal(got.sort_values(["site", "week"]).reset_index(drop=True), want, check_dtype=False)
    with pytest.raises(ValueError):
        forecasting.retrain_check(spark, sf01, str(tmp_path), dt.datetime(2020, 1, 1))
