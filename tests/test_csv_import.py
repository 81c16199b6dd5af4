"""Import of CSV exports; the readings are made up for the test."""

import pytest

from meterflow.plans.io import import_csv

ROWS = '''localtime,alarm,module(equipment),activePower
20260105000000,"a, ""b""
c",M1,10.0
20260105003000,, M1,NaN
20260105004000,,M1,20.0
20260105004000,,,5.0
bad,,M1,7.0
'''


def test_import_keeps_rows_and_columns_in_place(spark, tmp_path):
    (tmp_path / "export.csv").write_text(ROWS)
    got = {r["module"]: r["hourly_pow"] for r in import_csv(spark, str(tmp_path / "export.csv"), str(tmp_path / "out")).collect()}
    assert got == {"M1": 15.0, " M1": None}


def test_import_needs_the_meter_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("localtime,activePower\n20260105000000,1.0\n")
    with pytest.raises(ValueError):
        import_csv(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"))
