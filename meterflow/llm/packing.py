"""Packing documents into training sequences of a fixed number of tokens.

1. Each document is encoded and cut at every full window; what remains is one piece.
2. The pieces' lengths, those of longer ones in steps of a few tokens, give a histogram of
   bounded size.  From it a plan is made: all combinations of up to two lengths that fill a
   window but for a few tokens are enumerated, non-negative least squares finds how often each
   should repeat, and the repeats are rounded.  The rest is packed greedily, longest first,
   again by counts.
   Pieces for which nothing fits are laid end to end and cut at the window's end.
3. A piece's rank among those of its length tells its place in the plan.

Only the histogram and the plan pass through the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tasks import map_batches, table
from meterflow.llm.token_store import with_end
from meterflow.llm.tokens import WORD_BPE, tokenizer_json, worker_encoder
from meterflow.session import checkpoint_root

WINDOW = 4096
END_ID = 2
_EXACT, _STEP = 128, 8  # longer pieces count as the next multiple of _STEP tokens
_CUT = 64  # pieces are cut at multiples of this many tokens
_FULL = 0.98  # a greedy sequence must be filled at least this far


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, window: int) -> Iterator[pa.RecordBatch]:
    """Pieces of each document with their checksum and, for the last, running checksums."""
    encoder = worker_encoder(definition)
    for batch in batches:
        docs, texts = batch.columns
        for k in range(0, len(docs), 1000):
            ids, counts = with_end(*encoder.encode(texts[k:k + 1000]), end_id)
            data = memoryview(ids.astype("<u4")).cast("B")
            rows, at = [], 0
            for doc, n in zip(docs[k:k + 1000].to_pylist(), counts.tolist()):
                for start in range(0, n, window):
                    size, running, check = min(window, n - start), [], 0
                    first = 4 * (at + start)
                    if size < window:
                        for cut in range(0, 4 * size, 4 * _CUT):
                            check = zlib.crc32(data[first + cut:first + min(cut + 4 * _CUT, 4 * size)], check)
                            running.append(check)
                    else:
                        check = zlib.crc32(data[first:first + 4 * size])
                    rows.append((doc, start, size, check, n, running))
                at += n
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "running"])


def _checksum_between(before: int, after: int, size: int) -> int:
    """Checksum of ``size`` bytes, from those of all bytes before them and up to their end."""
    blank = bytes(size)
    return after ^ zlib.crc32(blank, before) ^ zlib.crc32(blank)


def fill_ways(counts: np.ndarray, window: int) -> np.ndarray:
    """Combinations of two lengths that leave less than ``_STEP`` tokens of a window empty, and of one that leave little.

    One row (length a, number of a, length b, number of b) per way; none needs more pieces than there are.
    """
    present, out = np.flatnonzero(counts), [np.zeros((0, 4), np.int64)]
    for a in present.tolist():
        m = np.arange(1, min(window // a, int(counts[a])) + 1)
        room, b = window - a * m, present[present < a]
        alone = m[(room < _STEP) | (room < a) & (room <= (1 - _FULL) * window)]
        out.append(np.stack([np.full(len(alone), a), alone, np.full(len(alone), a), np.zeros(len(alone), int)], axis=1))
        n = room[:, None] // b
        i, k = np.nonzero((room[:, None] - n * b < _STEP) & (n > 0) & (n <= counts[b]))
        out.append(np.stack([np.full(len(i), a), m[i], b[k], n[i, k]], axis=1))
    return np.concatenate(out)


def fit_repeats(ways: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Non-negative least squares: how often to use each way, so that pieces used and pieces there are differ least.

    An active-set method: ways that would lower the difference most, no two of them with a
    length in common, join the set in use; then the best repeats of the set are solved for, and
    ways that would need negative repeats leave it.  The set never has more ways than there are
    lengths, so few ways share all the repeats.
    """
    a, m, b, n = ways.T
    norm, repeats, used = np.sqrt(m * m + n * n), np.zeros(len(ways)), np.zeros(len(ways), bool)
    lengths = np.flatnonzero(counts)
    row = np.zeros(len(counts), np.int64)
    row[lengths] = np.arange(len(lengths))
    for _ in range(rounds):
        off = counts - np.bincount(a, m * repeats, len(counts)) - np.bincount(b, n * repeats, len(counts))
        slope = np.where(used, 0, (m * off[a] + n * off[b]) / norm)
        best, free, busy = np.argsort(-slope)[:20 * len(lengths)], len(lengths) - np.count_nonzero(used), set()
        for k in best[slope[best] > 0.01].tolist():
            if free and a[k] not in busy and b[k] not in busy:
                busy |= {a[k], b[k]}
                used[k], free = True, free - 1
        if not busy:
            break
        while True:
            some = np.flatnonzero(used)
            uses = np.zeros((len(lengths), len(some)))
            np.add.at(uses, (row[a[some]], np.arange(len(some))), m[some])
            np.add.at(uses, (row[b[some]], np.arange(len(some))), n[some])
            found = np.linalg.solve(uses.T @ uses + 1e-6 * np.eye(len(some)), uses.T @ counts[lengths])
            if (found > 0).all():
                break
            used[some[found <= 0]] = False
        repeats = np.zeros(len(ways))
        repeats[some] = found
    return repeats


@dataclass
class Plan:
    """Places for pieces by length and rank.

    A slot row is (length, first rank, ranks, pieces of this length per sequence, first
    sequence, place in the sequence); ``ribbon`` rows are (length, first rank, ranks, first token).
    ``solved`` pieces have their place from least squares.
    """

    slots: np.ndarray
    ribbon: np.ndarray
    ribbon_sequence: int
    solved: int


def plan_sequences(counts: np.ndarray, units: int) -> Plan:
    """Places for ``counts[l]`` pieces of ``l`` tokens, l = 0 to ``units``, in windows of ``units``."""
    left, taken = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
    slots, sequence = [], 0

    def use(parts: list[tuple[int, int]], repeats: int) -> None:
        nonlocal sequence
        place = 0
        for length, number in parts:
            slots.append((length, taken[length], number * repeats, number, sequence, place))
            taken[length] += number * repeats
            left[length] -= number * repeats
            place += number
        sequence += repeats

    ways = fill_ways(left, units)
    if len(ways):
        repeats = np.rint(fit_repeats(ways, left)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
            a, m, b, n = ways[k].tolist()
            fits = min(int(repeats[k]), int(left[a]) // m, int(left[b]) // n if n else int(left[a]))
            if fits > 0:
                use([(a, m), (b, n)] if n else [(a, m)], fits)
    solved = int(taken.sum())
    ribbon = []
    while left.any():
        parts, room = [], units
        for length in np.flatnonzero(left)[::-1].tolist():
            if number := min(int(left[length]), room // length):
                parts.append((length, number))
                room -= length * number
        if units - room >= _FULL * units:
            use(parts, min(int(left[length]) // number for length, number in parts))
        else:  # the longest finds no company: laid end to end with others like it
            length = parts[0][0]
            ribbon.append((length, taken[length], left[length]))
            left[length] = 0
    sizes = np.array([r[0] * r[2] for r in ribbon], np.int64)
    rows = np.array([(*r, at) for r, at in zip(ribbon, np.cumsum(sizes) - sizes)], np.int64).reshape(-1, 4)
    return Plan(np.array(sorted(slots), np.int64).reshape(-1, 6), rows, sequence, solved)


def _place(batches: Iterator[pa.RecordBatch], plan: Plan, window: int) -> Iterator[pa.RecordBatch]:
    """Give each ranked piece its sequence and order there; cut those on the ribbon."""
    keys = lambda rows: rows[:, 0] * (1 << 48) + rows[:, 1]
    slot_keys, ribbon = keys(plan.slots), {int(r[0]): r for r in plan.ribbon}
    units = window - _CUT  # a cut moves back by less than _CUT tokens
    for batch in batches:
        doc, start, length, check, total, unit, rank = (batch.column(k).to_numpy() for k in (0, 1, 2, 3, 4, 6, 7))
        slot = np.maximum(np.searchsorted(slot_keys, unit * (1 << 48) + rank, "right") - 1, 0)
        rows = plan.slots[slot] if len(plan.slots) else np.zeros((len(doc), 6), np.int64)
        nth = rank - rows[:, 1]
        planned = (rows[:, 0] == unit) & (nth < rows[:, 2])
        each = np.maximum(rows[:, 3], 1)
        out = [[x[planned] for x in (doc, start, length, check, total, rows[:, 4] + nth // each, rows[:, 5] + nth % each)]]
        more = []
        for i in np.flatnonzero(~planned).tolist():
            _, first, _, begin = ribbon[int(unit[i])]
            at = int(begin + (rank[i] - first) * unit[i])
            end, size, running, done, before = at + int(unit[i]), int(length[i]), batch.column(5)[i].as_py(), 0, 0
            while done < size:
                sequence = at // units
                edge = (sequence + 1) * units
                cut = size if end <= edge else min(size, done + (edge - at) // _CUT * _CUT)
                if cut > done:
                    after = running[-1 if cut == size else cut // _CUT - 1]
                    part = _checksum_between(before, after, 4 * (cut - done)) if done else after
                    more.append((doc[i], start[i] + done, cut - done, part, total[i], plan.ribbon_sequence + sequence, at))
                done, before, at = cut, running[cut // _CUT - 1] if cut < size and cut else 0, edge
        if more:
            out.append([np.array(c, np.int64) for c in zip(*more)])
        yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)],
                              names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "place"])


def pack(docs: DataFrame, tokenizer: str, end_id: int = END_ID, window: int = WINDOW) -> DataFrame:
    """The pieces of all documents and where they stand in the packed sequences.

    ``docs`` needs ``doc_id`` and ``text``; null text is empty and has the end id alone.
    ``tokenizer`` is the content of a tokenizer file; ``window`` is a multiple of 64.  Returns
    one row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens`` (with the end
    id), ``sequence_id`` and ``offset``.  A sequence holds at most ``window`` ids without gaps.
    Rows that repeat a document are packed like others.
    """
    checkpoint_root(docs.sparkSession)
    step = partial(_pieces, definition=tokenizer, end_id=end_id, window=window)
    pieces = (map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), step,
                          "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, running array<long>")
              .withColumns({"unit": F.when(F.col("length") <= _EXACT, F.col("length")).otherwise(F.ceil(F.col("length") / _STEP) * _STEP), "task": F.spark_partition_id()}).checkpoint())
    # Ranks within a length: counts of earlier tasks, then the order inside the task.
    tallies = pieces.groupBy("unit", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(window + 1, np.int64)
    for row in tallies.groupBy("unit").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["unit"]] = row["n"]
    earlier = Window.partitionBy("unit").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = tallies.select("unit", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("unit", "task").orderBy("doc_id", "start", "length", "ids_crc32")
    ranked = (pieces.withColumn("nth", F.row_number().over(inside) - 1).join(begins, ["unit", "task"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "running", "unit",
                      (F.col("begin") + F.col("nth")).alias("rank")))
    placed = map_batches(ranked, partial(_place, plan=plan_sequences(counts, window), window=window),
                         "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, place long")
    before = (Window.partitionBy("sequence_id").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens.  See ``pack``."""
    return pack(table(spark, data_dir, "documents"), tokenizer_json(WORD_BPE, tokenizer_dir))
