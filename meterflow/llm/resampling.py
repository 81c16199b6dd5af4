"""Draw the documents that look most like a target collection, by the importance of their word runs.

Every run of up to so many words is a feature, counted in one of a fixed number of buckets by
its CRC-32.  A bucket's gain is the logarithm of how much more frequent it is in the target
than in all documents, and a document's weight is the mean gain of its features.  Adding
Gumbel noise to the weights and taking the highest sums draws without replacement in
proportion to the exponents of the weights.

The checksum of a run is not computed from its bytes: each document is scanned once, which
leaves the running checksum after every word.  A checksum is linear over bits, so the one of
any run follows from the two running checksums around it, after moving the earlier one on by
the run's length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tasks import map_batches, table
from meterflow.operators.ranking import rank_by

BUCKETS = 10_000
RUN_WORDS = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
_PART = 1 << 20  # bytes of a text that are split into words at once

# ASCII letters in lower case and digits; other ASCII separates words, and bytes of other characters stay.
_SIGNS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_POLYNOMIAL = 0xEDB88320  # CRC-32 with its bits reversed


def _next_byte() -> np.ndarray:
    """What a zero byte makes of each last byte of a register."""
    rest = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        rest = (rest >> np.uint32(1)) ^ np.where(rest & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    return rest


_STEP = _next_byte()


def _zero_byte(register: np.ndarray) -> np.ndarray:
    return _STEP[register & np.uint32(255)] ^ (register >> np.uint32(8))


def _move(tables: np.ndarray, register: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its values for each of a register's four bytes."""
    parts = [tables[k][(register >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def _moves() -> list[np.ndarray]:
    """Maps that move a checksum on by 1, 2, 4, ... zero bytes."""
    bytes_ = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    out = [_zero_byte(bytes_)]
    for _ in range(31):
        out.append(_move(out[-1], out[-1]))
    return out


_MOVES = _moves()


def moved_on(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The share of earlier bytes' ``checksums`` in those of texts that go on for ``lengths`` more bytes."""
    out = checksums.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        on = np.flatnonzero(lengths >> k & 1)
        out[on] = _move(_MOVES[k], out[on])
    return out


def scan(words: list[bytes], before: int = 0) -> list[int]:
    """The running checksum after each word of a text whose words are joined by single spaces."""
    joined = b" ".join(words).replace(b" ", b"\n ").split(b"\n")
    return list(accumulate(joined, lambda crc, piece: zlib.crc32(piece, crc), initial=before))[1:]


def run_checksums(texts: list[list[bytes]], most: int) -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32 of every run of 1 to ``most`` words, joined by single spaces, and the number of its text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    total = int(sizes.sum())
    if not total:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    after = np.fromiter((crc for t in texts if t for crc in scan(t)), np.uint32, total)
    ends = np.cumsum(np.fromiter((len(w) + 1 for t in texts for w in t), np.int64, total))
    owner = np.repeat(np.arange(len(texts)), sizes)
    first = np.append(True, owner[1:] != owner[:-1])
    # Before a word stands the running checksum of the words before it and a space.
    register = ~np.append(np.uint32(0), after[:-1])
    before = np.where(first, np.uint32(0), ~_zero_byte(register ^ np.uint32(32)))
    starts = np.append(0, ends[:-1])
    found, owners = [], []
    for n in range(min(most, int(sizes.max()))):
        begin = np.flatnonzero(owner[:total - n] == owner[n:])
        end = begin + n
        found.append(after[end] ^ moved_on(before[begin], ends[end] - 1 - starts[begin]))
        owners.append(owner[begin])
    return np.concatenate(found), np.concatenate(owners)


def _texts(column: pa.Array, most: int) -> Iterator[tuple[list[int], list[list[bytes]], list[int]]]:
    """Rows and their words, some thousand at a time, and how many words of each were there before.

    A long text comes in several parts; each repeats the words that runs into it begin with.
    """
    rows, texts, known, held = [], [], [], 0
    for row, text in enumerate(column.cast(pa.large_binary())):
        signs, at, last = (text.as_py() or b"").translate(_SIGNS), 0, []
        while at < len(signs):
            end = signs.find(b" ", at + _PART)
            end = len(signs) if end < 0 else end
            words = signs[at:end].split()
            rows.append(row)
            texts.append(last + words)
            known.append(len(last))
            last, at, held = texts[-1][max(0, len(texts[-1]) - most + 1):] if most > 1 else [], end, held + len(words)
            if held > 50_000:
                yield rows, texts, known
                rows, texts, known, held = [], [], [], 0
    if rows:
        yield rows, texts, known


def _features(column: pa.Array, most: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Buckets of features, their rows, their counts (-1 takes back one that an earlier part had), and words."""
    for rows, texts, known in _texts(column, most):
        numbers = np.array(rows)
        for part, sign in ((texts, 1), ([t[:k] for t, k in zip(texts, known)], -1)):
            if any(part):
                found, owner = run_checksums(part, most)
                words = np.bincount(numbers, [sign * len(t) for t in part], len(column)).astype(np.int64)
                yield (found % np.uint32(buckets)).astype(np.int64), numbers[owner], sign, words


def _count(batches: Iterator[pa.RecordBatch], most: int, buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for found, _, sign, _ in _features(batch.column(0), most, buckets):
            counts += sign * np.bincount(found, minlength=buckets)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], gains, most: int) -> Iterator[pa.RecordBatch]:
    gains = gains.value
    for batch in batches:
        total, number, words = (np.zeros(len(batch), np.int64) for _ in range(3))
        for found, rows, sign, size in _features(batch.column(1), most, len(gains)):
            total += sign * np.bincount(rows, gains[found], len(batch)).astype(np.int64)  # whole numbers far below 2 ** 53
            number += sign * np.bincount(rows, minlength=len(batch))
            words += size
        weight = total // np.maximum(number, 1)
        yield pa.record_batch([batch.column(0), pa.array(words), pa.array(number), pa.array(weight)],
                              names=["doc_id", "n_words", "n_features", "weight"])


def bucket_counts(texts: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all rows' ``text`` per bucket; null counts as empty."""
    parts = map_batches(texts.select("text"), partial(_count, most=run_words, buckets=buckets), "bucket long, n long")
    out = np.zeros(buckets)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most ``buckets`` rows
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its frequency in the target over that in all documents."""
    size = len(everything)
    return np.floor(1000 * np.log((target + 1) * (everything.sum() + size) / ((everything + 1) * (target.sum() + size)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             run_words: int = RUN_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, favouring those like ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are not read.
    Words are runs of digits, letters A to Z without regard to case, and characters beyond
    ASCII.  Returns one row per document: ``doc_id``, ``n_features``, ``weight`` (0 without features),
    ``score`` (the weight with noise that depends on seed and doc_id alone), ``rank`` (its place
    among the drawn, else null) and ``n_words``.  Null text is empty; a null doc_id draws the noise of
    an empty one; of rows that share a score and an id, any comes first.
    """
    gains = bucket_gains(bucket_counts(docs, run_words, buckets), bucket_counts(target, run_words, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    weighed = map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                          partial(_weigh, gains=shared, most=run_words),
                          "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    ranked = rank_by(scored, [(F.col("n_words") >= least_words).desc(), F.desc("score"), F.asc("doc_id")], kind="long")
    drawn = ranked.agg(F.floor(F.count_if(F.col("n_words") >= least_words) * percent / 100)).first()[0]
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tenth of the documents is most like the benchmark's texts?  See ``resample``."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
