"""Token totals by source, language and tokenizer version, kept current by signed changes.

A batch of changes becomes a few rows of signed sums, appended to a table.  Totals are the
sums over all batches, so that neither inserts nor deletes nor revisions read old documents
again.  A batch may be committed twice, by a retry or a rerun: readers count one complete
attempt of each batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tasks import map_batches, table
from meterflow.llm.tokens import BYTE_BPE, tokenizer_json, worker_encoder
from meterflow.session import work_dir

KEYS = ["source", "lang", "tokenizer"]


def _count(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(definition)
    for batch in batches:
        for k in range(0, len(batch), 1000):
            part = batch.slice(k, 1000)
            counts = encoder.encode(part.column(3))[1]
            yield pa.record_batch([*part.columns[:3], pa.array(counts)], names=["doc_id", "source", "lang", "tokens"])


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and ``tokens`` of each document; null text has none."""
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text"),
                       partial(_count, definition=definition), "doc_id long, source string, lang string, tokens long")


def signed_sums(changes: DataFrame) -> DataFrame:
    """Sums of a batch: ``docs`` and ``tokens`` to add per source, language and tokenizer.

    ``changes`` has ``change`` ("insert", "delete" or "revise"), the keys, ``tokens`` and, for a
    revision, ``old_tokens``.  A revision that moves a document to other keys is a delete and
    an insert.  Null keys are keys of their own; null counts are 0.
    """
    now, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
    return changes.groupBy(*KEYS).agg(
        F.sum(sign).cast("long").alias("docs"),
        F.sum(F.when(F.col("change") == "revise", now - old).otherwise(sign * now)).cast("long").alias("tokens"))


def commit(changes: DataFrame, folder: str, batch: str) -> None:
    """Append a batch's signed sums to the table in ``folder``.

    Every row carries the number of rows of its attempt, by which readers know a whole one.
    """
    sums = signed_sums(changes).checkpoint()
    (sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex), "rows": F.lit(sums.count())})
     .write.mode("append").parquet(folder))


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current ``docs`` and ``tokens`` per source, language and tokenizer; zero totals left out."""
    log = spark.read.parquet(folder)
    whole = (log.groupBy("batch", "attempt").agg(F.count(F.lit(1)).alias("n"), F.max("rows").alias("rows"))
             .where("n = rows").groupBy("batch").agg(F.min("attempt").alias("attempt")))
    return (log.join(whole, ["batch", "attempt"]).groupBy(*KEYS)
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0 OR tokens <> 0"))


def document_token_totals(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of all documents, each counted as an insert.  See ``totals``."""
    counted = count_tokens(table(spark, data_dir, "documents"), tokenizer_json(BYTE_BPE, tokenizer_dir))
    folder = work_dir(spark, "token-totals") + "/sums"
    commit(counted.withColumns({"tokenizer": F.lit(BYTE_BPE), "change": F.lit("insert"), "old_tokens": F.lit(0)}), folder, "documents")
    return totals(spark, folder)
