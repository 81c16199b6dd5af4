"""Quality grades of documents from an ordinal cumulative-link regression.

Grades run from 0 (toxic) over 1 (poor) to 2 (good).  One score per document, the sum of the
weights of its hashed words and of its writing habits (capitals, marks after words,
repetition), is compared with ordered thresholds: the probability of a grade of k or more
is the logistic function of the score minus threshold k.  All grades share the weights.

The weights are fitted on a bounded sample.  Only features whose share of documents clearly
differs between two grades have one, so that names and noise do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tasks import map_batches, spread, table

GRADES = 3
#: Labelled documents of each grade to learn from, and the words of one at most, spread over all of it.
SAMPLE_DOCS = 1500
SAMPLE_WORDS = 4000
_LEAST_DOCS = 5
_CLEARLY = 4.5  # standard errors


def features(text: str | None, most: int | None = None) -> np.ndarray:
    """Hashes of a text's features: its distinct words, and how often it has which habits.

    With ``most``, only so many words are looked at for the distinct ones; habits follow from all.
    """
    words = (text or "").split()
    found = set(words)
    total = max(1, len(words))
    names = {w.strip(".,;:!?*$%&#|\"'()[]").lower()
             for w in (found if most is None else {w for run in spread(words, most, 20) for w in run})}
    capitals = sum(w.isupper() and len(w) > 1 for w in words)
    marked = sum(not w[-1].isalnum() and w[-1] not in ".,;:?" for w in words)
    habits = {"capitals": capitals / total, "marked": marked / total, "distinct": len(found) / total}
    keys = [*names, *(f"\n{name} {int(10 * share)}" for name, share in habits.items()), f"\nlength {total.bit_length()}"]
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(k) for k in keys], np.uint64))


@dataclass
class Grader:
    """Hashes of the features with a weight, in order, and the thresholds of grades 1 and up."""

    known: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: list[np.ndarray]) -> np.ndarray:
        """For each document the probabilities of grade 1 or more, 2 or more, and so on."""
        sizes = np.array([len(f) for f in found])
        flat = np.concatenate(found)
        at = np.minimum(np.searchsorted(self.known, flat), len(self.known) - 1)
        values = np.where(self.known[at] == flat, self.weights[at], 0.0)
        score = np.bincount(np.repeat(np.arange(len(found)), sizes), values, len(found))
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -500, 500)))


def fit(found: list[np.ndarray], grades: np.ndarray, grade_count: int = GRADES, rounds: int = 1000,
        shrink: float = 1e-3) -> Grader:
    """Maximum likelihood with a penalty on large weights, by scaled gradient steps."""
    start = np.arange(grade_count - 1) - (grade_count - 2) / 2
    if not found:
        return Grader(np.zeros(1, np.uint64), np.zeros(1), start)
    names, counts = np.unique(np.concatenate(found), return_counts=True)
    doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
    flat = np.concatenate(found)
    own = np.searchsorted(names, flat)
    have = np.stack([np.bincount(own[grades[doc] == g], minlength=len(names)) for g in range(grade_count)])
    size = np.maximum(1, np.bincount(grades, minlength=grade_count))[:, None]
    part = have / size
    clear = np.zeros(len(names), bool)
    for a in range(grade_count):
        for b in range(a):
            pooled = (have[a] + have[b] + 1) / (size[a] + size[b] + 2)
            clear |= np.abs(part[a] - part[b]) > _CLEARLY * np.sqrt(pooled * (1 - pooled) * (1 / size[a] + 1 / size[b]))
    clear &= counts >= _LEAST_DOCS
    known = names[clear] if clear.any() else names
    at = np.minimum(np.searchsorted(known, flat), len(known) - 1)
    keep = known[at] == flat
    doc, at = doc[keep], at[keep]
    weights, low, gaps = np.zeros(len(known)), start[0], np.zeros(grade_count - 2)
    squares, low_square, gap_squares = np.full(len(known), 1e-8), 1e-8, np.full(grade_count - 2, 1e-8)
    share = 1 / np.maximum(1, np.bincount(grades, minlength=grade_count))[grades] / len(np.unique(grades))
    for _ in range(rounds):
        limits = low + np.append(0, np.cumsum(np.exp(gaps)))  # ordered by construction
        score = np.bincount(doc, weights[at], len(found))
        tails = 1 / (1 + np.exp(np.clip(limits[None, :] - score[:, None], -500, 500)))
        bounds = np.hstack([np.ones((len(found), 1)), tails, np.zeros((len(found), 1))])
        rows = np.arange(len(found))
        above, below = bounds[rows, grades], bounds[rows, grades + 1]
        chance = np.maximum(above - below, 1e-12)
        slopes = bounds * (1 - bounds)  # of each tail, in the score
        up, down = share * slopes[rows, grades] / chance, share * slopes[rows, grades + 1] / chance
        slope = np.bincount(at, (up - down)[doc], len(known)) - shrink * weights / len(found)
        by_limit = np.bincount(grades + 1, down, grade_count + 1)[1:grade_count] - np.bincount(grades, up, grade_count + 1)[1:grade_count]
        by_gap = np.array([by_limit[k + 1:].sum() for k in range(grade_count - 2)]) * np.exp(gaps)
        squares += slope ** 2
        low_square += by_limit.sum() ** 2
        gap_squares += by_gap ** 2
        weights += 0.2 * slope / np.sqrt(squares)
        low += 0.2 * by_limit.sum() / np.sqrt(low_square)
        gaps += 0.2 * by_gap / np.sqrt(gap_squares)
    return Grader(known, weights, low + np.append(0, np.cumsum(np.exp(gaps))))


def _grade(batches: Iterator[pa.RecordBatch], grader) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 500):
            part = batch.slice(k, 500)
            tails = grader.value.tails([features(t) for t in part.column(1).to_pylist()])
            yield pa.record_batch([part.column(0), pa.array(tails.sum(axis=1)), pa.array(tails[:, 0]), pa.array(tails[:, -1])],
                                  names=["doc_id", "expected_grade", "p_acceptable", "p_good"])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of each text, the last column, after the other columns."""
    for batch in batches:
        found = [features(t, SAMPLE_WORDS).view(np.int64) for t in batch.column(3).to_pylist()]
        yield pa.record_batch([*batch.columns[:3], pa.array(found, pa.list_(pa.int64()))], names=["grade", "nth", "doc_id", "found"])


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Expected grade of each document, learned from the rated ones.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``, each 0 or
    1, and rows without both are not used.  Returns one row per input row: ``doc_id``,
    ``expected_grade`` (0 to 2), ``p_acceptable`` (grade 1 or more), ``p_good`` (grade 2) and
    ``selected``, whether good is more likely than not.  Null counts as empty text.  Without
    any label every document has the same probabilities.
    """
    rated = (labels.where("quality IS NOT NULL AND toxic IS NOT NULL")
             .select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade")))
    # In two halves by hash, each short enough for Spark to cut the ranking down before the shuffle.
    chosen = Window.partitionBy("grade", F.pmod(F.xxhash64("doc_id"), F.lit(2))).orderBy(F.xxhash64("doc_id"), "doc_id")
    texts = docs.select("doc_id", "text")
    known = texts.where(F.col("text").isNotNull()).select("doc_id")
    sample = (rated.join(known, "doc_id").withColumn("nth", F.row_number().over(chosen)).where(F.col("nth") <= SAMPLE_DOCS // 2))
    rows = texts.join(F.broadcast(sample), "doc_id").select("grade", "nth", F.col("doc_id").cast("long").alias("doc_id"), "text")
    learned = (map_batches(rows, _learn, "grade int, nth int, doc_id long, found array<long>").toArrow()  # bounded by SAMPLE_DOCS
               .sort_by([("grade", "ascending"), ("nth", "ascending"), ("doc_id", "ascending")]))
    grader = fit([f.values.to_numpy().view(np.uint64) for f in learned["found"]], learned["grade"].to_numpy().astype(np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(grader)
    return (map_batches(texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), partial(_grade, grader=shared),
                        "doc_id long, expected_grade double, p_acceptable double, p_good double")
            .withColumn("selected", F.col("p_good") >= 0.5))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected quality grade of every document.  See ``grade_documents``."""
    return grade_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
