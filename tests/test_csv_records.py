"""CSV files read in several tasks; the alarm texts are made up to hold every awkward sign."""

import random

import pytest
from pyspark.sql import functions as F

from meterflow.sources import csvrecords
from meterflow.sources.readings import CSV_OPTIONS

TEXTS = ["plain", 'say ""no""', "a,b", "one\ntwo", '\n\n""\n,', "", "x" * 700, "long\n" * 300, 'ends ""', "é\r\nü"]


def rows_of(frame):
    return sorted(tuple("" if v is None else v for v in r) for r in frame.collect())


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_split_files_give_the_same_rows(spark, tmp_path, end):
    rng = random.Random(1)
    for name in ("a", "b"):
        rows = [f'{name}{k},"{rng.choice(TEXTS)}",{k}' for k in range(400)]
        (tmp_path / f"{name}.csv").write_bytes((end.join(["module(equipment),alarm,n", *rows]) + end).encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    want = rows_of(spark.read.options(**CSV_OPTIONS).csv(str(tmp_path)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for most in ("997", "20000", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", most)
            got = csvrecords.read_csv(spark, str(tmp_path), CSV_OPTIONS)
            assert rows_of(got) == want and got.columns == ["module(equipment)", "alarm", "n"]
            if most == "997":
                assert csvrecords.csv_records(spark, str(tmp_path)).select(F.spark_partition_id()).distinct().count() > 8
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_rows_are_parsed_once_and_kept(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('a,b\n1,"x\ny"\n2,z\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "9")  # the quoted text crosses blocks
        got = csvrecords.read_csv(spark, str(path), CSV_OPTIONS)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    path.unlink()
    assert rows_of(got) == rows_of(got) == [("1", "x\ny"), ("2", "z")]
