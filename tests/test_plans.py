"""Plan shape: relational jobs stay in the JVM, filters and columns reach the scan."""

import os

import pytest

from meterflow.plans import io, profile, series


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [series.hourly_by_series, series.zscore_by_series, series.feature_table,
                                 series.time_lags, profile.power_describe, profile.iqr_outliers])
def test_no_python_in_relational_jobs(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert not any(x in p for x in ("Python", "Pandas", "InArrow"))


def test_idle_filter_pushed_to_scan(spark, sf001):
    p = plan(profile.idle_consumption(spark, sf001))
    pushed = p[p.index("PushedFilters:"):].split("]")[0]
    assert "EqualTo(operation,0)" in pushed and "GreaterThan(activePower,0.0)" in pushed


def test_rollup_reads_only_needed_columns(spark, sf001):
    p = plan(series.hourly_by_series(spark, sf001))
    schema = p[p.index("ReadSchema:"):].split("\n")[0]
    assert "voltageR" not in schema and "alarm" not in schema and "activePower" in schema


def test_ingest_law(spark, sf001):
    clean = io.ingest_readings(spark, sf001)
    bad = io.reading_quarantine(spark, sf001)
    total = spark.read.parquet(os.path.join(sf001, "readings.parquet")).count()
    assert clean.count() + bad.count() == total
    assert set(r["reason"] for r in bad.select("reason").distinct().collect()) <= {"missing_module", "bad_localtime"}


def test_ingest_rerun_replaces_output(spark, sf001, tmp_path):
    a = io.ingest_readings(spark, sf001, str(tmp_path)).count()
    b = io.ingest_readings(spark, sf001, str(tmp_path)).count()
    assert a == b


def test_csv_readings_bind_by_name(spark, tmp_path):
    from meterflow.sources.readings import READING_COLUMNS, read_readings
    # Made-up rows for the test, with the columns in a different order and one extra column.
    path = tmp_path / "readings.csv"
    path.write_text("extra,activePower,localtime,module,operation\n"
                    "x,12.5,20260105000406,F0000-CMP01,1\n"
                    "y,NaN,20260931000000,F0000-CMP02,0\n")
    df = read_readings(spark, str(path), fmt="csv")
    assert df.columns[:len(READING_COLUMNS)] == READING_COLUMNS and df.columns[-1] == "extra"
    rows = sorted(df.collect(), key=lambda r: r["module"])
    assert rows[0]["activePower"] == 12.5 and rows[0]["operation"] == 1 and rows[0]["extra"] == "x"
    assert rows[1]["activePower"] is None and rows[1]["voltageR"] is None
    bad = tmp_path / "bad.csv"
    bad.write_text("module,localtime\nA,20260105000406\n")
    with pytest.raises(ValueError):
        read_readings(spark, str(bad), fmt="csv")


def test_versioned_write_never_replaces_existing_data(spark, tmp_path):
    from meterflow.sources.versions import current_version, write_version
    base = str(tmp_path / "table")
    first = write_version(spark.range(3), base)
    second = write_version(spark.range(5), base)
    assert first != second and current_version(spark, base) == second
    assert spark.read.parquet(first).count() == 3 and spark.read.parquet(second).count() == 5
    assert current_version(spark, str(tmp_path / "missing")) is None
