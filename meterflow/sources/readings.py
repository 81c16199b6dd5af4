"""Raw meter readings: declared schema, name binding, validation and ingest.

A reading is *valid* when its meter tag is present and its packed local time
is a real ``yyyyMMddHHmmss`` instant.  Valid readings feed every series; the
rest go to a quarantine table with the reason, so the two together account
for every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions import nan_to_null, parse_packed_time
from meterflow.sources.csvrecords import read_csv

# Declared reading columns, in the collector's order, with their types.
READING_FIELDS: list[tuple[str, T.DataType]] = [
    ("module", T.StringType()),
    ("localtime", T.StringType()),
    ("activePower", T.DoubleType()),
    ("operation", T.IntegerType()),
    ("voltageR", T.DoubleType()),
    ("voltageS", T.DoubleType()),
    ("voltageT", T.DoubleType()),
    ("currentR", T.DoubleType()),
    ("currentS", T.DoubleType()),
    ("currentT", T.DoubleType()),
    ("powerFactorR", T.DoubleType()),
    ("powerFactorS", T.DoubleType()),
    ("powerFactorT", T.DoubleType()),
    ("reactivePowerLagging", T.DoubleType()),
    ("reactivePowerLeading", T.DoubleType()),
    ("accumActiveEnergy", T.DoubleType()),
    ("frequency", T.DoubleType()),
    ("rtuId", T.LongType()),
    ("alarm", T.StringType()),
    ("received_at", T.TimestampNTZType()),
]
READING_COLUMNS = [name for name, _ in READING_FIELDS]
READING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in READING_FIELDS])
REQUIRED_COLUMNS = ("module", "localtime", "activePower")
DOUBLE_COLUMNS = [n for n, t in READING_FIELDS if isinstance(t, T.DoubleType)]

# The eleven electrical channels used for correlation analysis.
ELECTRICAL_CHANNELS = [
    "voltageR", "voltageS", "voltageT",
    "currentR", "currentS", "currentT",
    "powerFactorR", "powerFactorS", "powerFactorT",
    "reactivePowerLagging", "activePower",
]
# Measurements a reading must all carry to count as complete.
COMPLETE_COLUMNS = ["activePower", "operation", "voltageR", "voltageS", "voltageT",
                    "currentR", "currentS", "currentT", "powerFactorR", "powerFactorS",
                    "powerFactorT", "reactivePowerLagging"]

# Names under which the collector's CSV export carries declared columns.
EXPORT_NAMES = {"module(equipment)": "module"}
# Quoted texts may hold commas, quotes (doubled) and line breaks.
CSV_OPTIONS = {"header": "true", "inferSchema": "false", "multiLine": "true", "escape": '"'}


def conform_readings(df: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """Bind columns by name, cast the declared ones, keep unknown extras.

    Raises when a required column is absent.  Declared columns missing from
    the input are added as nulls.  NaN in double columns becomes null unless
    ``nan_as_null`` is off (for outputs that must reproduce stored rows).
    """
    present = set(df.columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"readings lack required columns: {missing}")
    cols: list[Column] = []
    for name, dtype in READING_FIELDS:
        c = F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)
        if nan_as_null and isinstance(dtype, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(name))
    extras = [F.col(c) for c in df.columns if c not in set(READING_COLUMNS)]
    return df.select(*cols, *extras)


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None, nan_as_null: bool = True) -> DataFrame:
    """Read readings from Parquet or a headed CSV and conform them.

    CSV is read with every column as a string bound by its header name, so the
    column order of the file does not matter, then cast by name.  Empty fields are null.
    A large file is split between tasks, line breaks inside quotes or not.
    """
    if fmt != "csv":
        return conform_readings(spark.read.format(fmt).options(**options or {}).load(path), nan_as_null)
    df = read_csv(spark, path, CSV_OPTIONS | (options or {}))
    df = df.select(*[F.nullif(df[f"`{c}`"], F.lit("")).alias(EXPORT_NAMES.get(c, c)) for c in df.columns])
    # One loop over all numbers: a cast written out per column makes code too long for Java to compile.
    doubles = [c for c in DOUBLE_COLUMNS if c in df.columns]
    others = [c for c in df.columns if c not in doubles]
    df = df.select(*[df[f"`{c}`"] for c in others], F.transform(F.array(*doubles), lambda v: v.cast("double")).alias("_numbers"))
    df = df.select(*[df[f"`{c}`"] for c in others], *[F.col("_numbers")[k].alias(c) for k, c in enumerate(doubles)])
    return conform_readings(df, nan_as_null)


def with_dt(readings: DataFrame) -> DataFrame:
    """Add ``dt``, the parsed packed local time (null when it does not parse)."""
    return readings.withColumn("dt", parse_packed_time("localtime"))


def is_valid(module: str = "module", dt: str = "dt") -> Column:
    return F.col(module).isNotNull() & F.col(dt).isNotNull()


def drawing_while_stopped() -> Column:
    """Reading draws power while reported stopped: ``operation = 0`` and power > 0.

    Written on the stored columns so both comparisons reach the Parquet scan;
    NaN power (which compares greater than any number) never matches.
    """
    p = F.col("activePower")
    return (F.col("operation") == 0) & (p > 0) & ~F.isnan(p)


def valid_readings(readings: DataFrame) -> DataFrame:
    """Conformed readings that can be placed in a series and in time, with ``dt``."""
    return with_dt(readings).where(is_valid())


def quarantine_reason() -> Column:
    return (F.when(F.col("module").isNull(), F.lit("missing_module"))
            .when(F.col("dt").isNull(), F.lit("bad_localtime")))


def quarantined_readings(readings: DataFrame) -> DataFrame:
    """Rows that cannot be placed, with all stored columns and a reason."""
    keep = [c for c in readings.columns]
    return (with_dt(readings)
            .withColumn("reason", quarantine_reason())
            .where(F.col("reason").isNotNull())
            .select(*keep, "reason"))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Valid rows with NaN measurements as null and ``dt`` added."""
    parsed = with_dt(raw).where(is_valid())
    return parsed.select(*[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c)
                           for c in parsed.columns])


def ingest(raw: DataFrame, clean_base: str, quarantine_base: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean typed readings table and the quarantine table.

    ``raw`` is bound by name with NaN kept (``read_readings(..., nan_as_null=False)``):
    clean rows get NaN as null, quarantined rows keep every value as stored.
    Each table is written as a new committed version under its base folder,
    so a rerun after a stop replaces what readers see instead of adding to
    it, and nothing existing is deleted.  Clean rows are clustered by meter
    and time inside each file so later meter or time filters skip row
    groups.  Returns both tables as read back from storage.
    """
    from meterflow.sources.versions import write_version

    spark = raw.sparkSession
    clean = write_version(clean_readings(raw).sortWithinPartitions("module", "dt"), clean_base)
    bad = write_version(quarantined_readings(raw), quarantine_base)
    return spark.read.parquet(clean), spark.read.parquet(bad)
