"""End-to-end jobs: the forecast run's outputs and laws, the report and the profile."""

import os

import pytest

from meterflow.operators.trees import BoostSettings
from meterflow.plans import pipeline


def test_report_and_profile_run(spark, sf001, tmp_path):
    rep = pipeline.anomaly_report_refresh(spark, sf001, str(tmp_path / "rep")).toPandas()
    assert {"kpi", "matrix"} <= set(rep["section"])
    prof = pipeline.eda_profile(spark, sf001).toPandas()
    assert {"overview", "nulls", "operation", "power", "calendar", "acf", "module_stats",
            "iqr_outliers", "correlation", "idle"} <= set(prof["section"])
