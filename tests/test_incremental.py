"""Stored summaries, outage alerts and level shifts against plain computations."""

import datetime as dt
import itertools
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow.operators import shifts, silent
from meterflow.plans import energy, streams
from meterflow.sources.partstore import last_record
from meterflow.sources.readings import valid_readings
from meterflow.sources.tables import Tables
from meterflow.streaming import outages, upsert
from tests.conftest import data_root
from tests.oracle import assert_same

READING = "module string, localtime string, activePower double, received_at timestamp_ntz"


def _readings(spark, rows):
    """Made-up readings: (meter, day of January, hour, power, day of arrival)."""
    return spark.createDataFrame([(m, f"202601{d:02}{h:02}0000", p, dt.datetime(2026, 1, a)) for m, d, h, p, a in rows], READING)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_profile_from_day_summaries(spark, scale):
    folder = os.path.join(data_root(), scale)
    got = streams.profile_refresh(spark, folder).persist()
    assert_same(got.drop("p05", "p50", "p95"), streams.PROFILE_REFRESH_SQL, folder, keys=["module", "month"])
    values = (valid_readings(Tables(spark, folder).readings).where("activePower IS NOT NULL")
              .select("module", F.trunc("dt", "month").alias("month"), "activePower").toPandas())
    exact = {k: np.sort(g.to_numpy()) for k, g in values.groupby(["module", "month"])["activePower"]}
    for row in got.collect():
        if not row["n_values"]:
            assert row["p05"] is row["p50"] is row["p95"] is row["mean_kw"] is None
            continue
        have = exact[row["module"], row["month"]]
        for q, value in ((0.05, row["p05"]), (0.5, row["p50"]), (0.95, row["p95"])):
            first, last = np.searchsorted(have, value, "left") + 1, np.searchsorted(have, value, "right")
            assert first <= last  # one of the values
            room = 0.01 * len(have) + 1
            assert first - room <= q * len(have) <= last + room


def test_refresh_rewrites_only_touched_dates(spark):
    store = tempfile.mkdtemp(prefix="days-")
    old = _readings(spark, [("A", 1, 0, 1.0, 2), ("A", 2, 0, 5.0, 3), ("B", 2, 1, None, 3)])
    assert streams.refresh_day_summaries(old, store)
    before = last_record(spark, store)["parts"]
    new = old.union(_readings(spark, [("A", 2, 5, 8.0, 9), ("A", 3, 0, 2.0, 9)]))
    assert streams.refresh_day_summaries(new, store)
    after = last_record(spark, store)["parts"]
    assert not streams.refresh_day_summaries(new, store) and last_record(spark, store)["parts"] == after
    assert before["2026-01-01"] == after["2026-01-01"] and before["2026-01-02"] != after["2026-01-02"]
    got = {r["module"]: r for r in streams.dayprofile.monthly_profile(
        streams.read_store(spark, store, streams.dayprofile.SUMMARY_SCHEMA)).collect()}
    a, b = got["A"], got["B"]
    assert (a["n_days"], a["n_rows"], a["mean_kw"], a["min_kw"], a["max_kw"], a["p50"]) == (3, 4, 4.0, 1.0, 8.0, 2.0)
    assert a["std_kw"] == pytest.approx(np.std([1, 5, 8, 2], ddof=1))
    assert (b["n_rows"], b["n_values"], b["std_kw"], b["p95"]) == (1, 0, None, None)


def test_hourly_table_keeps_months_without_new_readings(spark):
    store = tempfile.mkdtemp(prefix="months-")
    rows = lambda *times: spark.createDataFrame([("A", t, p, dt.datetime(2026, 3, a)) for t, p, a in times], READING)
    first = rows(("20260105000000", 1.0, 1), ("20260205000000", 2.0, 1))
    assert upsert.merge_increment(first, store, None)
    before = last_record(spark, store)["parts"]
    assert upsert.merge_increment(first.union(rows(("20260205003000", 4.0, 2))), store, None)
    after = last_record(spark, store)["parts"]
    assert before["2026-01"] == after["2026-01"] and before["2026-02"] != after["2026-02"]
    assert sorted(r["hourly_pow"] for r in upsert.current_table(spark, store).collect()) == [1.0, 3.0]


def test_stores_without_readings_are_empty(spark):
    store = tempfile.mkdtemp(prefix="none-")
    assert not streams.refresh_day_summaries(_readings(spark, []), store)
    assert streams.dayprofile.monthly_profile(
        streams.read_store(spark, store, streams.dayprofile.SUMMARY_SCHEMA)).count() == 0
    assert upsert.current_table(spark, store).count() == 0


def test_outages_are_raised_split_and_withdrawn(spark):
    landing, store = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="outages-")
    equipment = spark.createDataFrame([("A", "S"), ("B", "S"), ("never", "S")], "module string, site string")

    def arrive(name, rows):
        _readings(spark, [(m, 1, h, None, 1) for m, h in rows]).coalesce(1).write.parquet(os.path.join(landing, name))
        outages.run_outage_alerts(spark, os.path.join(landing, "*"), store, equipment)
        return sorted(((r["module"], r["started_at"].hour, r["ended_at"] and r["ended_at"].hour, r["hours"])
                       for r in outages.standing_outages(spark, store, equipment).collect()))

    assert arrive("a", [("A", 0), ("B", 0), ("B", 5), ("other", 9)]) == [("A", 1, None, 5), ("B", 1, 5, 4)]
    assert arrive("b", [("B", 3), ("B", 3), ("A", 5)]) == [("A", 1, 5, 4), ("B", 1, 3, 2), ("B", 4, 5, 1)]
    assert arrive("c", [("B", 4), ("A", 2)]) == [("A", 1, 2, 1), ("A", 3, 5, 2), ("B", 1, 3, 2)]
    outages.run_outage_alerts(spark, os.path.join(landing, "*"), store, equipment)  # restart: nothing new
    log = [(r["batch_id"], r["event"], r["module"], r["started_at"].hour) for r in outages.alert_log(spark, store).collect()]
    assert sorted(log) == [(0, "raised", "A", 1), (0, "raised", "B", 1), (1, "changed", "A", 1), (1, "changed", "B", 1),
                           (1, "raised", "B", 4), (2, "changed", "A", 1), (2, "raised", "A", 3), (2, "withdrawn", "B", 4)]


def _cheapest(levels):
    """Every way to cut, tried one by one."""
    n, best = len(levels), None
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            parts = np.split(levels, cuts)
            if min(map(len, parts)) >= 3:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + k * n * (levels.mean() / 20) ** 2
                if best is None or cost < best[0] - 1e-9:
                    best = cost, cuts
    return best[1] if best else ()


def test_cuts_equal_trying_all(spark):
    rng = np.random.default_rng(5)
    for n in (1, 5, 6, 9, 13):
        for _ in range(15):
            levels = rng.integers(0, 4, n).astype(float) + np.repeat(rng.integers(0, 30, n), 4)[:n]
            assert shifts.best_cuts(levels) == _cheapest(levels) == shifts.best_cuts(2 * levels)
    assert shifts.best_cuts(np.full(50, 0.1)) == shifts.best_cuts(np.zeros(50)) == ()


def test_level_shift_rows(spark, sf01):
    day = [dt.datetime(2026, 1, d, h) for d in range(1, 11) for h in (3, 9)]
    rows = [("A", t, 10.0 if t.day < 6 else 15.0) for t in day] + [("B", t, 7.0) for t in day] + [("A", day[0], None)]
    got = shifts.level_shifts(spark.createDataFrame(rows, "module string, dt timestamp_ntz, hourly_pow double")).collect()
    assert [tuple(r) for r in got] == [("A", dt.date(2026, 1, 6), 10.0, 15.0, 50.0)]
    assert energy.level_shifts(spark, sf01).where("after_kw = before_kw").count() == 0


def test_estimates_stay_near_the_ends_of_a_long_gap(spark):
    ends = [dt.datetime(2020, 1, 1), dt.datetime(2026, 1, 1)]
    hourly = spark.createDataFrame([("S", "A", t, 4.0) for t in ends], "site string, module string, dt timestamp_ntz, hourly_pow double")
    got = silent.estimated_hours(hourly).toPandas()
    assert len(got) == 14 and set(got["estimate"]) == {4.0}
    assert pd.Timestamp(2020, 1, 8) in set(got["dt"]) and pd.Timestamp(2025, 12, 25) in set(got["dt"])
