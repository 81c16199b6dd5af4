"""Forecaster: boosting against a plain search, early stopping, distributed fits, recursion semantics."""

import datetime as dt
import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow.operators import forecaster as fc
from meterflow.operators import trees
from meterflow.operators.features import FEATURES, feature_table
from meterflow.operators.trees import BoostSettings
from meterflow.plans import forecasting

T0 = dt.datetime(2026, 1, 5)


def seasonal(spark, days=20, keys=("A", "B")):
    rng = np.random.default_rng(5)
    rows = []
    for k, key in enumerate(keys):
        for i in range(days * 24):
            v = 100 + 10 * k + 20 * math.sin(2 * math.pi * i / 24) + rng.normal(scale=1.0)
            rows.append((key, T0 + dt.timedelta(hours=i), float(v)))
    return spark.createDataFrame(rows, "site string, dt timestamp_ntz, hourly_pow double")


@pytest.fixture(scope="module")
def small_fit(spark):
    ft = feature_table(seasonal(spark), ["site"]).persist()
    return ft, fc.fit(ft, FEATURES, "hourly_pow", BoostSettings(n_estimators=8), F.col("dt") >= T0 + dt.timedelta(days=16))


def made_up(n=240, seed=3):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 6, n), rng.normal(size=n).round(1), rng.normal(size=n)]).astype(float)
    return x, 100 + 10 * np.sin(x[:, 0]) + 5 * (x[:, 1] > 0.3) + rng.normal(size=n), rng.integers(-2**62, 2**62, n)


def plain_boosting(x, y, settings):
    """Every threshold of every leaf is tried; the split of largest gain comes first."""
    score = np.full(len(y), y.mean())
    for _ in range(settings.n_estimators):
        rest, leaves = y - score, [np.arange(len(y))]
        while len(leaves) < settings.num_leaves:
            best = (0, None, None, None)
            for k, rows in enumerate(leaves):
                for f in range(x.shape[1]):
                    for cut in np.unique(x[rows, f])[:-1]:
                        left, right = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                        if min(len(left), len(right)) >= settings.min_child_samples:
                            gain = sum(rest[r].sum() ** 2 / len(r) for r in (left, right)) - rest[rows].sum() ** 2 / len(rows)
                            best = max(best, (gain, k, left, right), key=lambda b: b[0])
            if best[1] is None:
                break
            leaves[best[1]:best[1] + 1] = best[2:]
        for rows in leaves:
            score[rows] += settings.learning_rate * rest[rows].mean()
    return score


@pytest.mark.parametrize("leaves", [2, 7, 31])
def test_boosting_equals_a_plain_search(leaves):
    x, y, marks = made_up()
    settings = BoostSettings(n_estimators=4, learning_rate=0.3, num_leaves=leaves, min_child_samples=5)
    got = trees.boost(x, y, np.zeros(len(y), bool), marks, settings).ensemble
    assert np.allclose(got.predict(x), plain_boosting(x, y, settings), rtol=0, atol=1e-5)
    assert max(np.count_nonzero(t.feature < 0) for t in got.trees) == leaves


def test_training_stops_fifty_rounds_after_the_best():
    x, y, marks = made_up(600)
    held = np.arange(600) >= 400
    got = trees.boost(x, y, held, marks, BoostSettings(n_estimators=1000, learning_rate=0.2), patience=50)
    assert got.ensemble.n_trees == len(got.squared) == got.best_round + 50
    assert got.best_rmse ** 2 == min(got.squared)
    best = got.ensemble.prefix(got.best_round).predict(x[held])
    assert np.mean((best - y[held]) ** 2) == pytest.approx(got.best_rmse ** 2)
    assert np.mean(np.abs(best - y[held])) == pytest.approx(got.best_mae)


def test_row_order_and_sampling():
    x, y, marks = made_up()
    settings = BoostSettings(n_estimators=5, subsample=0.7, colsample_bytree=0.7)
    order = np.random.default_rng(1).permutation(len(y))
    fits = [trees.boost(x[o], y[o], np.zeros(len(y), bool), marks[o], settings).ensemble for o in (slice(None), order)]
    assert (fits[0].predict(x) == fits[1].predict(x)).all()
    taken = [settings.sampled(marks, k).mean() for k in range(40)]
    assert 0.67 < np.mean(taken) < 0.73 and len({settings.features(9, k).tobytes() for k in range(20)}) > 5


def test_models_over_all_tasks_equal_those_in_one(spark, monkeypatch):
    monkeypatch.setattr(fc, "STORED_ROUNDS", 2)
    x, y, _ = made_up()
    rows = spark.createDataFrame([(*a, b, k % 2, k % 5 == 0) for k, (a, b) in enumerate(zip(x.tolist(), y.tolist()))],
                                 "a double, b double, c double, y double, part int, held boolean").repartition(3)
    settings = BoostSettings(n_estimators=3, learning_rate=0.3, num_leaves=6, min_child_samples=5)
    jobs = [fc.Job(settings, 0), fc.Job(replace(settings, subsample=0.8, colsample_bytree=0.7, n_estimators=2), 1, patience=1)]
    one, spread = (fc.fit_models(rows, ["a", "b", "c"], "y", jobs, rows_in_task=n) for n in (10**6, 0))
    for a, b in zip(one, spread, strict=True):
        assert (a.n_train, a.n_valid, a.best_round) == (b.n_train, b.n_valid, b.best_round) and a.n_valid
        assert np.allclose(a.squared, b.squared, rtol=1e-12) and np.allclose(a.absolute, b.absolute, rtol=1e-12)
        assert (a.ensemble.predict(x) == b.ensemble.predict(x)).all()


def test_empty_sides_fail(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 0, True)], "a double, y double, part int, held boolean")
    with pytest.raises(ValueError, match="learn"):
        fc.fit_models(rows, ["a"], "y", [fc.Job(BoostSettings())])
    with pytest.raises(ValueError, match="measure"):
        fc.fit_models(rows.withColumn("held", F.lit(False)), ["a"], "y", [fc.Job(BoostSettings(), patience=5)])


def test_model_beats_mean_on_seasonal_signal(spark, small_fit):
    ft, model = small_fit
    held = ft.where(F.col("dt") >= T0 + dt.timedelta(days=16))
    y = held.toPandas()["hourly_pow"]
    assert len(y) == model.n_valid and model.absolute[-1] < float((y - y.mean()).abs().mean())
    scored = fc.predict_frame(held.select("hourly_pow", *FEATURES), model.ensemble, FEATURES).toPandas()
    assert (scored["predicted"] - scored["hourly_pow"]).abs().mean() == pytest.approx(model.absolute[-1])


class LagPlusOne:
    """A stand-in model whose prediction is lag_1 + 1."""

    def predict(self, x):
        return np.asarray(x)[:, FEATURES.index("lag_1")] + 1.0


def test_trials_are_seeded_and_in_range():
    a, b = fc.draw_trials(10, 42), fc.draw_trials(10, 42)
    assert a == b
    for s in a:
        assert 200 <= s.n_estimators <= 1000 and 0.01 <= s.learning_rate <= 0.1
        assert 20 <= s.num_leaves <= 100 and 10 <= s.min_child_samples <= 100
        assert 0.6 <= s.subsample <= 1.0 and 0.6 <= s.colsample_bytree <= 1.0


def fold_arrays(spark, folder):
    """Per fold the training and validation rows of the site features, as plain arrays."""
    rows = forecasting.fold_rows(spark, folder).toPandas()
    side = lambda part: (part[FEATURES].to_numpy(float), part["hourly_pow"].to_numpy())
    return [(side(f[~f.held]), side(f[f.held])) for _, f in rows.groupby("fold")]


def test_cross_validation_and_tuning(spark, sf01):
    """The baseline and the chosen trial, fitted again fold by fold outside Spark."""
    folds = fold_arrays(spark, sf01)

    def errors(settings, patience):
        for (x, y), (vx, vy) in folds:
            held = np.arange(len(y) + len(vy)) >= len(y)
            got = trees.boost(np.vstack([x, vx]), np.append(y, vy), held, np.zeros(len(held), np.int64), settings, patience)
            yield got.best_mae if patience else got.absolute[-1]

    cv = forecasting.cross_validate(spark, sf01).orderBy("fold").toPandas()
    assert cv["mae"].tolist() == pytest.approx(list(errors(forecasting.BASELINE, None)), rel=1e-9)
    assert [(a, b) for a, b in zip(cv.n_train, cv.n_valid)] == [(len(t[1]), len(v[1])) for t, v in folds]
    out = forecasting.tune_forecaster(spark, sf01).orderBy("trial").toPandas()
    assert out["trial"].tolist() == list(range(10)) and out["is_best"].sum() == 1
    assert out.loc[out["is_best"], "val_mae"].iloc[0] == out["val_mae"].min()
    trials, val, best = forecasting.tune(spark, sf01)
    model = forecasting.tuned_model(spark, sf01).ensemble
    assert model.n_trees == trials[best].n_estimators
    assert max(np.count_nonzero(t.feature < 0) for t in model.trees) <= trials[best].num_leaves
    assert all(out["val_mae"] == [val[t] for t in range(10)]) and (out["val_mae"] > 0).all()


def test_training_error_and_importance(spark, sf01):
    model = forecasting.baseline_model(spark, sf01).ensemble
    rows = forecasting.site_features(forecasting.Tables(spark, sf01)).toPandas()
    x, y = rows[FEATURES].to_numpy(float), rows["hourly_pow"].to_numpy()
    row = forecasting.train_forecaster(spark, sf01).first()
    assert (row["n_train"], row["n_trees"]) == (len(y), 500)
    assert row["train_rmse"] == pytest.approx(math.sqrt(np.mean((model.predict(x) - y) ** 2)))
    # The gain of a split is what it takes off the squared error of the tree's own fit.
    gains, score = dict.fromkeys(FEATURES, 0.0), np.full(len(y), model.base)
    for tree in model.trees:
        rest, waiting = y - score, [(0, np.arange(len(y)))]
        while waiting:
            node, own = waiting.pop()
            spread = lambda r: ((rest[r] - rest[r].mean()) ** 2).sum()
            if tree.feature[node] < 0:
                score[own] += tree.value[node]
                continue
            left = x[own, tree.feature[node]] <= tree.threshold[node]
            gains[FEATURES[tree.feature[node]]] += spread(own) - spread(own[left]) - spread(own[~left])
            waiting += [(tree.left[node], own[left]), (tree.right[node], own[~left])]
    got = {r["feature"]: r["importance"] for r in forecasting.feature_importance(spark, sf01).collect()}
    assert got == pytest.approx({f: g / sum(gains.values()) for f, g in gains.items()}, abs=1e-6)


def test_holdout_and_feature_sets(spark, sf01):
    cutoff = T0 + dt.timedelta(days=15)
    train = forecasting.holdout_train(spark, sf01, cutoff).first()
    scored = forecasting.score_holdout(spark, sf01, cutoff).toPandas()
    assert math.sqrt(np.mean((scored.actual - scored.predicted) ** 2)) == pytest.approx(train["holdout_rmse"])
    assert len(scored) == train["n_holdout"]
    sets = {r["model"]: r for r in forecasting.compare_feature_sets(spark, sf01, cutoff).collect()}
    assert set(sets) == {"calendar_sensor", "calendar_sensor_lag"} and all(r["MAE"] <= r["RMSE"] for r in sets.values())
    assert sets["calendar_sensor_lag"]["n_holdout"] == train["n_holdout"]
    with pytest.raises(ValueError):
        forecasting.holdout_train(spark, sf01)  # twenty days leave nothing before the default cutoff


def test_boosting_keeps_little_beside_its_rows():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(200_000, 9)), rng.normal(size=200_000)
    held, marks = np.zeros(len(y), bool), np.arange(len(y))
    tracemalloc.start()
    trees.boost(x, y, held, marks, BoostSettings(n_estimators=2))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 * len(y)
