"""Near duplicates: 64-bit SimHash fingerprints linked through vantage-point trees.

Fingerprints that differ in at most ``bits`` places are linked.  They are dealt into
shards so that every linked pair shares one: the 64 bits are cut into blocks, and a
shard holds all fingerprints that agree on all but ``bits`` of the blocks.  Fingerprints
near the boundary of a shard thus sit in the overlapping ones too.  Within a shard a
vantage-point tree splits the fingerprints by their Hamming distance to one of them and
follows only branches that the triangle inequality leaves open.

The number of blocks follows from the number of distinct fingerprints, so that an
average shard has at most ``shard_size`` of them at any scale.  Large groups of near copies
cost little: a shard hands on one link per fingerprint, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import components
from meterflow.llm.tasks import keep_first, map_batches, table
from meterflow.session import checkpoint_root

WORDS = 4
BITS = 4
SHARD_SIZE = 4096
_LEAF = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """SimHash of a text's shingles of ``words`` words, each hashed by XXH64 with seed 42.

    A bit is set if more than half of the shingles have it set.  A text of fewer words is
    one shingle; a text without words gives 0.
    """
    found = text.translate(_LOWER).split()
    if not found:
        return 0
    ends = np.cumsum([len(w) + 1 for w in found])
    joined = b" ".join(found)
    last = (ends[words - 1:] if len(found) > words else ends[-1:]) - 1
    first = np.append(0, ends[:len(last) - 1])
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())]), np.uint8)
    # Eight bits' counts side by side in the bytes of one word: no byte overflows within 255 rows.
    lanes = np.unpackbits(hashes).view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    counts = np.ascontiguousarray(sums).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(last)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t, words) for t in batch.column(2).to_pylist()], np.uint64)
        yield pa.record_batch([*batch.columns[:2], pa.array(prints.view(np.int64))], names=["doc_id", "text_hash", "print"])


class _Links:
    """Groups of points that are linked so far, with links not yet merged into them."""

    def __init__(self, size: int):
        self.group = np.arange(size)
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.pairs.append((a, b))
        self.waiting += len(a)
        if self.waiting > 200_000:
            self.merge()

    def merge(self) -> np.ndarray:
        if self.pairs:
            a, b = (np.concatenate(x) for x in zip(*self.pairs))
            self.pairs, self.waiting = [], 0
            while len(a):
                low = np.minimum(self.group[a], self.group[b])
                np.minimum.at(self.group, self.group[a], low)
                np.minimum.at(self.group, self.group[b], low)
                while (self.group[self.group] != self.group).any():
                    self.group = self.group[self.group]
                open_ = self.group[a] != self.group[b]
                a, b = a[open_], b[open_]
        return self.group


def linked_groups(prints: np.ndarray, bits: int = BITS) -> np.ndarray:
    """For each fingerprint the number of the first one in its group of linked ones."""
    links = _Links(len(prints))
    branches = [(np.arange(len(prints)), np.arange(len(prints)))]  # points below a node, queries that reach it
    while branches:
        points, queries = branches.pop()
        if len(points) > _LEAF:
            vantage = points[len(points) // 2]
            far = np.bitwise_count(prints[points] ^ prints[vantage])
            near = points[far <= bits]
            links.add(near, np.full(len(near), vantage))
            middle = int(np.median(far))
            if far.max() > middle:
                reach = np.bitwise_count(prints[queries] ^ prints[vantage])
                branches.append((points[far <= middle], queries[reach <= middle + bits]))
                branches.append((points[far > middle], queries[reach + np.uint8(bits) > middle]))
                continue
        for k in range(0, len(points), _LEAF):
            leaf, groups = points[k:k + _LEAF], links.group
            asked = queries[groups[queries] != groups[leaf[0]]] if (groups[leaf] == groups[leaf[0]]).all() else queries
            for j in range(0, len(asked), 1 << 14):
                some = asked[j:j + (1 << 14)]
                q, p = np.nonzero(np.bitwise_count(prints[some][:, None] ^ prints[leaf][None, :]) <= bits)
                new = some[q] < leaf[p]
                if new.any():
                    links.add(some[q[new]], leaf[p[new]])
    return links.merge()


def _link_shards(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between fingerprints; rows arrive ordered by shard."""
    def links(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        group = linked_groups(prints.view(np.uint64), bits)
        own = group != np.arange(len(group))
        return prints[own], prints[group[own]]

    held = None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(x) for x in zip(held, columns)]
        part, key, prints = columns
        cuts = np.flatnonzero((part[1:] != part[:-1]) | (key[1:] != key[:-1])) + 1
        found = [links(prints[a:b]) for a, b in zip(np.append(0, cuts), cuts) if b - a > 1]
        held = [c[cuts[-1] if len(cuts) else 0:] for c in columns]
        if found:
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])
    if held is not None and len(held[0]) > 1:
        yield pa.record_batch([pa.array(x) for x in links(held[2])], names=["a", "b"])


def _agreeing_masks(count: int, bits: int, shard_size: int) -> list[int]:
    """Masks of the blocks that a shard's fingerprints agree on; enough blocks for ``count``."""
    blocks = bits + 1
    while blocks < bits + 4 and count / 2 ** (64 * (blocks - bits) / blocks) > shard_size:
        blocks += 1
    cuts = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(some) for some in combinations(parts, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_groups(docs: DataFrame, words: int = WORDS, bits: int = BITS,
                shard_size: int = SHARD_SIZE) -> DataFrame:
    """Each document with its fingerprint and the group of near duplicates it belongs to.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are not read.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links between fingerprints that
    differ in at most ``bits`` bits.  Texts that are null or have no word share fingerprint 0,
    which is linked like any other.  A null doc_id ranks behind all others.  Rows that share
    a doc_id are linked by their own texts alone.  ``text_hash`` (xxhash64 of the text) and
    ``group`` (a number of the linked group) follow.
    """
    checkpoint_root(docs.sparkSession)
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"),
                        F.xxhash64("text").alias("text_hash"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    printed = map_batches(texts, partial(_fingerprints, words=words), "doc_id long, text_hash long, print long").checkpoint()
    nodes = printed.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    masks = _agreeing_masks(nodes.count(), bits, shard_size)
    shards = (nodes.select(F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks]))
                           .alias("part", "key"), "print")
              .repartition("part", "key").sortWithinPartitions("part", "key"))
    linked = components(map_batches(shards, partial(_link_shards, bits=bits), "a long, b long"))
    labelled = nodes.join(linked, nodes["print"] == linked["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("group"))
    least = labelled.groupBy("group").agg(F.min("first").alias("component_id"))
    return printed.join(labelled.join(least, "group"), "print").select(
        F.nullif("doc_id", F.lit(last)).alias("doc_id"),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.nullif("component_id", F.lit(last)).alias("component_id"), "text_hash", "group")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other?  See ``near_groups``."""
    return near_groups(table(spark, data_dir, "documents"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates.  See ``keep_first``."""
    groups = near_groups(docs).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    return keep_first(docs, groups, "group")
