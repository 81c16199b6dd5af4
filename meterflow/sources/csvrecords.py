"""Read quoted CSV files in parallel, line breaks inside quotes included.

A file can be cut anywhere if one knows whether the cut lies inside quotes.  That only needs
the number of quotes before it: the first pass counts them per block of the file, and their sums
in order tell how each block begins.  The second pass puts lines into records, block by block;
the few records that cross from one block into the next are joined afterwards.  Spark's CSV parser
then reads single records.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.session import checkpoint_root, ship_package, stored

WHOLE, BEGIN, REST = 0, 1, 2  # a record, its first lines, or lines that continue one of an earlier block


def _records(lines: pa.Array, inside: bool) -> tuple[pa.Array, pa.Array, pa.Array, bool]:
    """Lines that continue an earlier record, whole records, and the last record's lines if it stays open."""
    odd = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False) % 2
    within = (np.cumsum(odd) - odd + inside) % 2 == 1  # a line that begins inside quotes
    starts = np.flatnonzero(~within)
    if not len(starts):
        return lines, lines[:0], lines[:0], bool((odd.sum() + inside) % 2)
    ends = np.append(starts[1:], len(lines))
    still_open = bool((odd.sum() + inside) % 2)
    last = starts[-1] if still_open else len(lines)
    starts, ends = (starts[:-1], ends[:-1]) if still_open else (starts, ends)
    single = ends - starts == 1
    whole = lines.take(pa.array(starts[single]))
    joined = ["\n".join(lines[a:b].to_pylist()) for a, b in zip(starts[~single].tolist(), ends[~single].tolist())]
    first = int(np.argmin(within))
    return lines[:first], pa.concat_arrays([whole, pa.array(joined, lines.type)]), lines[last:], still_open


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, start, inside, waiting, rest = None, 0, False, [], False

    def out(kind: int, values: pa.Array) -> pa.RecordBatch:
        n = len(values)
        return pa.record_batch([pa.array(np.full(n, block)), pa.array(np.full(n, kind, np.int32)), values.cast(pa.string())],
                               names=["block", "kind", "record"])

    def text(lines: list[pa.Array]) -> pa.Array:
        return pa.array(["\n".join(x for part in lines for x in part.to_pylist())], pa.string())

    for batch in batches:
        blocks = batch.column(1).to_numpy()
        for at in np.split(np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1) if len(blocks) else ():
            lines = batch.column(0)[int(at[0]):int(at[-1]) + 1]
            if blocks[at[0]] != block:
                if waiting:
                    yield out(REST if rest else BEGIN, text(waiting))
                block, waiting = int(blocks[at[0]]), []
                inside = rest = batch.column(2)[int(at[0])].as_py()
            before, whole, after, still_open = _records(lines, inside)
            if len(before):
                waiting.append(before)
            if waiting and (len(before) < len(lines) or not still_open):  # the record that was open ends here
                yield out(REST if rest else WHOLE, text(waiting))
                waiting, rest = [], False
            if len(whole):
                yield out(WHOLE, whole)
            if len(after):
                waiting.append(after)
            inside = still_open
    if waiting:
        yield out(REST if rest else BEGIN, text(waiting))


def _pieces(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records of each block (``block, kind, record``), not yet computed, and the blocks in their files."""
    checkpoint_root(spark)
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
              .select("file", "start", F.xxhash64("file", "start").alias("block"),
                      (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside")).checkpoint())
    # One row per block of input; a broadcast keeps the lines in their order.
    known = lines.join(F.broadcast(blocks), ["file", "start"]).select("value", "block", "inside")
    return known.mapInArrow(_join_lines, "block long, kind int, record string"), blocks


def _crossing(found: DataFrame, blocks: DataFrame) -> DataFrame:
    """``record``: those that cross from one block into the next, put together."""
    # A block has at most one record that came in open and one that stays open.
    parts = found.where(F.col("kind") != WHOLE).join(blocks.drop("inside"), "block")
    so_far = Window.partitionBy("file").orderBy("start", F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("nth", F.count_if(F.col("kind") == BEGIN).over(so_far)).groupBy("file", "nth")
            .agg(F.array_sort(F.collect_list(F.struct("start", (-F.col("kind")).alias("kind"), "record"))).alias("parts"))
            .select(F.array_join(F.col("parts.record"), "\n").alias("record")))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: every record of the CSV files at ``path`` as written, header lines included."""
    found, blocks = _pieces(spark, path)
    found = stored(found, "csv-records")
    return found.where(F.col("kind") == WHOLE).select("record").unionByName(_crossing(found, blocks))


def read_csv(spark: SparkSession, path: str, options: Mapping[str, str]) -> DataFrame:
    """The rows of headed CSV files, every column a string; ``options`` are those of Spark's CSV reader.

    All files have the columns of the first in the same order, and each begins with the same header.
    Records are parsed once, as they are found, and kept as typed files for whatever reads the rows.
    """
    columns = spark.read.options(**options).csv(path).columns
    header = spark.read.option("lineSep", "\n").text(path).limit(1).first()
    if header is None:
        return spark.read.options(**options).csv(path)
    schema = ", ".join(f"c{k} string" for k in range(len(columns)))
    # Lines may end as on Windows; the parser gives all line breaks inside values as "\\n" then.
    plain = F.regexp_replace(F.regexp_replace("record", "\r\n", "\n"), "\r$", "")
    record = F.when(F.col("record").endswith("\r"), plain).otherwise(F.col("record"))
    filled = (F.col("record") != header["value"]) & (F.trim(F.col("record"), F.lit("\r")) != "")
    known = {k: v for k, v in options.items() if k not in ("header", "inferSchema", "multiLine")}
    row = F.from_csv(record, schema, known).alias("row")
    found, blocks = _pieces(spark, path)
    whole = F.col("kind") == WHOLE
    found = stored(found.where(~whole | filled).select("block", "kind", F.when(~whole, F.col("record")).alias("record"),
                                                      F.when(whole, row).alias("row")), "csv-rows")
    rows = found.where(whole).select("row").unionByName(_crossing(found, blocks).where(filled).select(row))
    return rows.select("row.*").toDF(*columns)
