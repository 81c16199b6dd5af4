"""Streaming and incremental jobs equal their batch definitions, also after reruns."""

import os
import tempfile

from pyspark.sql import functions as F

from meterflow.plans import series, streams
from meterflow.streaming import readings as st
from meterflow.streaming import upsert as up
from meterflow.sources.tables import Tables


def _rows(df, cols):
    return sorted(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r)
                  for r in df.select(*cols).collect())


def test_stream_rollup_restart_does_not_double_count(spark, sf001):
    store = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(sf001, "readings.parquet")
    st.run_hourly_rollup(spark, source, store)
    st.run_hourly_rollup(spark, source, store)  # restart from the checkpoint: nothing new
    want = series.hourly_by_series(spark, sf001)
    cols = ["module", "dt", "hourly_pow"]
    assert _rows(st.current_hourly(spark, store), cols) == _rows(want, cols)


def test_stream_rollup_with_late_file(spark, sf001):
    """Readings arriving in two files, the second holding late rows, give the batch result."""
    landing = tempfile.mkdtemp(prefix="landing-")
    store = tempfile.mkdtemp(prefix="stream-late-")
    raw = spark.read.parquet(os.path.join(sf001, "readings.parquet"))
    cut = raw.agg(F.percentile_approx("received_at", 0.7)).first()[0]
    raw.where(F.col("received_at") < cut).write.parquet(os.path.join(landing, "a"))
    st.run_hourly_rollup(spark, os.path.join(landing, "*"), store, zscore_alerts=True)
    raw.where(F.col("received_at") >= cut).write.parquet(os.path.join(landing, "b"))
    st.run_hourly_rollup(spark, os.path.join(landing, "*"), store, zscore_alerts=True)
    cols = ["module", "dt", "hourly_pow"]
    assert _rows(st.current_hourly(spark, store), cols) == _rows(series.hourly_by_series(spark, sf001), cols)
    z = series.zscore_by_series(spark, sf001).where("zscore_anomaly")
    acols = ["module", "dt", "hourly_pow", "z_score"]
    assert _rows(st.current_alerts(spark, store), acols) == _rows(z, acols)


def test_idle_alerts_once_per_reading(spark, sf001):
    sink = tempfile.mkdtemp(prefix="idle-")
    a = streams.stream_idle_alerts(spark, sf001, sink)
    b = streams.stream_idle_alerts(spark, sf001, sink)
    from meterflow.plans.profile import idle_consumption
    want = idle_consumption(spark, sf001)
    assert a.count() == b.count() == want.count()


def test_upsert_any_cutoff_and_repeats(spark, sf001):
    want = series.hourly_by_series(spark, sf001)
    cols = ["module", "dt", "hourly_pow"]
    readings = Tables(spark, sf001).readings
    lo, hi = readings.agg(F.min("received_at"), F.max("received_at")).first()
    for frac in (0.0, 0.5, 0.97):
        store = tempfile.mkdtemp(prefix="upsert-")
        cut = lo + (hi - lo) * frac
        assert up.merge_increment(readings, store, until=cut)
        assert not up.merge_increment(readings, store, until=cut)
        assert up.merge_increment(readings, store, until=None)
        assert not up.merge_increment(readings, store, until=None)
        assert _rows(up.current_table(spark, store), cols) == _rows(want, cols)


def test_upsert_job(spark, sf001):
    cols = ["module", "dt", "hourly_pow"]
    assert _rows(streams.hourly_series_upsert(spark, sf001), cols) == _rows(
        series.hourly_by_series(spark, sf001), cols)
