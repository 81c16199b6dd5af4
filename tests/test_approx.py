"""Sketch quantiles: every returned value is an input value within the allowed rank error."""

import os

import numpy as np
import pytest

from meterflow.plans import profile
from meterflow.sources.readings import valid_readings
from meterflow.sources.tables import Tables
from tests.conftest import data_root


def _values(spark, folder):
    v = valid_readings(Tables(spark, folder).readings).select("module", "activePower").toPandas()
    return {m: np.sort(g["activePower"].dropna().to_numpy()) for m, g in v.groupby("module")}, v


def _rank_ok(sorted_vals, value, q, slack):
    n = len(sorted_vals)
    lo = np.searchsorted(sorted_vals, value, side="left") + 1
    hi = np.searchsorted(sorted_vals, value, side="right")
    # Some rank of `value` among the 1-based ranks lo..hi must lie within slack of q*n.
    return hi >= lo and (lo - slack <= q * n <= hi + slack)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_power_quantiles(spark, scale):
    folder = os.path.join(data_root(), scale)
    vals, _ = _values(spark, folder)
    out = profile.approx_power_quantiles(spark, folder).toPandas()
    assert set(out["module"]) == {m for m, a in vals.items() if len(a)}
    for _, r in out.iterrows():
        a = vals[r["module"]]
        assert r["n"] == len(a)
        qs = [r["p05"], r["p25"], r["p50"], r["p75"], r["p95"]]
        assert qs == sorted(qs)
        for q, x in zip((0.05, 0.25, 0.5, 0.75, 0.95), qs):
            assert _rank_ok(a, x, q, 0.001 * len(a) + 1), (r["module"], q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_iqr_outliers(spark, scale):
    folder = os.path.join(data_root(), scale)
    vals, v = _values(spark, folder)
    out = profile.approx_iqr_outliers(spark, folder).toPandas()
    rows = v.groupby("module").size()
    assert set(out["module"]) == set(rows.index)
    for _, r in out.iterrows():
        a = vals[r["module"]]
        assert r["n_rows"] == rows[r["module"]]
        if len(a) == 0:
            assert r["n_outliers"] == r["n_rows"]
            continue
        # Integer ranks cannot come within 0.01*n of q*n for small n, so one rank of slack is allowed.
        for q, x in ((0.25, r["q1"]), (0.75, r["q3"])):
            assert _rank_ok(a, x, q, 0.01 * len(a) + 1)
        iqr = r["q3"] - r["q1"]
        assert r["lower"] == r["q1"] - 3 * iqr and r["upper"] == r["q3"] + 3 * iqr
        p = v.loc[v["module"] == r["module"], "activePower"]
        expect = int((~p.between(r["lower"], r["upper"])).sum())
        assert r["n_outliers"] == expect
