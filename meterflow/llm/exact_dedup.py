"""Exact duplicates, found by inserting whole texts into compressed radix tries.

1. Every task inserts its own texts into a trie and hands on one row per distinct
   text with its smallest id and number of copies, so a text that fills a third of
   the table crosses the shuffle once per task.
2. Those rows go to owners by length and content hash.  An owner inserts the full
   byte strings into its trie; only byte-for-byte equal texts meet in a node.
3. Each document finds its group by the SHA-256 of its text.

A trie that holds more than ``max_bytes`` hands over its heaviest subtree.  In step
1 that merely leaves more to merge.  In step 2 rows arrive ordered by length and
hash, and subtrees leave only between two hashes, when all copies have been seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tasks import keep_first, map_batches, table

#: Bytes of text that one trie holds before subtrees leave it.
MAX_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20


class RadixTrie:
    """Compressed trie of byte strings; a node is [label, children, smallest id, copies]."""

    def __init__(self) -> None:
        self.top: dict[int, list] = {}
        self.weight: dict[int, int] = {}  # bytes of labels below each first byte
        self.held = 0

    def add(self, text: bytes, ident: int, copies: int = 1) -> None:
        first = text[0] if text else -1
        children, at, size = self.top, 0, len(text)
        while True:
            key = text[at] if at < size else -1
            node = children.get(key)
            if node is None:
                children[key] = [text[at:], {}, ident, copies]
                self._grow(first, size - at + 64)
                return
            label = node[0]
            if not text.startswith(label, at):
                cut = _shared(label, text, at)
                lower = [label[cut:], node[1], node[2], node[3]]
                node[:] = [label[:cut], {label[cut]: lower}, None, 0]
                self._grow(first, 64)
            at += len(node[0])
            if at == size:
                node[2] = ident if not node[3] else min(node[2], ident)
                node[3] += copies
                return
            children = node[1]

    def _grow(self, first: int, size: int) -> None:
        self.weight[first] = self.weight.get(first, 0) + size
        self.held += size

    def pop(self) -> Iterator[tuple[bytes, int, int]]:
        """Remove the heaviest subtree below the root and yield its texts, ids and copies."""
        first = max(self.weight, key=self.weight.get)
        self.held -= self.weight.pop(first)
        rest = [(b"", self.top.pop(first))]
        while rest:
            above, (label, children, ident, copies) = rest.pop()
            text = above + label
            if copies:
                yield text, ident, copies
            rest.extend((text, node) for node in children.values())


def _shared(label: bytes, text: bytes, at: int) -> int:
    """Length of the common prefix of ``label`` and ``text[at:]``, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        mid = (low + high + 1) // 2
        if label[low:mid] == text[at + low:at + mid]:
            low = mid
        else:
            high = mid - 1
    return low


def _in_batches(rows: Iterator[tuple], width: int, types: list, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``, each of a few megabytes; the first field's length counts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[0]) + width
        if size > _BATCH_BYTES:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def _merge_in_task(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    def rows():
        trie = RadixTrie()
        for batch in batches:
            for ident, text in zip(*(c.to_pylist() for c in batch.columns)):
                trie.add(text, ident)
                while trie.held > max_bytes:
                    yield from trie.pop()
        while trie.top:
            yield from trie.pop()
    yield from _in_batches(rows(), 16, [pa.binary(), pa.int64(), pa.int64()], ["text", "keep_id", "n"])


def _merge_at_owner(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    def rows():
        trie, last = RadixTrie(), None
        for batch in batches:
            for length, digest, text, ident, n in zip(*(c.to_pylist() for c in batch.columns)):
                if (length, digest) != last:
                    last = length, digest
                    while trie.held > max_bytes:
                        yield from trie.pop()
                trie.add(text, ident, n)
        while trie.top:
            yield from trie.pop()
    yield from _in_batches(((hashlib.sha256(t).digest(), i, n) for t, i, n in rows()), 48,
                           [pa.binary(), pa.int64(), pa.int64()], ["sha", "keep_id", "group_size"])


def one_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one blank; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r" *[\t-\r][ \t-\r]*| {2,}", " ")


def exact_groups(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Each document with the group of equal texts it belongs to.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are not
    read.  Texts are equal if they are the same after ``one_spaced``; null, like
    nothing, is empty text.  Returns one row per input row: ``doc_id``, ``keep_id``
    (the group's smallest doc_id), ``group_size`` (rows in the group), ``kept`` (whether
    this row has that id), ``text_sha256`` and ``text_hash`` (xxhash64 of the text as it
    is).  Each row counts, also if it repeats a doc_id.  A null doc_id ranks behind all others.
    """
    last = (1 << 63) - 1
    ident = F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id")
    texts = docs.select(ident, one_spaced(F.col("text")).cast("binary").alias("text"))
    merged = map_batches(texts, partial(_merge_in_task, max_bytes=max_bytes),
                         "text binary, keep_id long, n long")
    owned = (merged.select(F.octet_length("text").alias("length"), F.xxhash64("text").alias("digest"),
                           "text", "keep_id", "n")
             .repartition("length", "digest").sortWithinPartitions("length", "digest"))
    groups = map_batches(owned, partial(_merge_at_owner, max_bytes=max_bytes),
                         "sha binary, keep_id long, group_size long")
    hashed = docs.select(ident, F.unhex(F.sha2(one_spaced(F.col("text")).cast("binary"), 256)).alias("sha"),
                         F.xxhash64("text").alias("text_hash"))
    return hashed.join(groups, "sha").select(
        F.nullif("doc_id", F.lit(last)).alias("doc_id"), F.nullif("keep_id", F.lit(last)).alias("keep_id"),
        "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"), "text_hash")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of an earlier one?  See ``exact_groups``."""
    return exact_groups(table(spark, data_dir, "documents"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts.  See ``keep_first``."""
    return keep_first(docs, exact_groups(docs), "text_sha256")
