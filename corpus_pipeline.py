"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps with the
same columns; the last returns the packed pieces.  Between stages the documents are written
as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import exact_dedup, language_id, mixing, packing, simhash_dedup
from meterflow.llm.tokens import WORD_BPE, tokenizer_json
from meterflow.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language: null, empty or without a letter."""
    return language_id.drop_unknown(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash_dedup.drop_near_copies(docs)


def balanced_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that small sources weigh more; some then occur several times."""
    return mixing.draw_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_json(WORD_BPE))


STAGES = [
    ("known_language", known_language),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("balanced_sources", balanced_sources),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
