"""Spelling variants: words one edit apart, each led back to its most frequent form.

Words are points: how often each letter occurs in them.  One inserted or deleted letter moves
a word by one step in this space, a replaced letter by two, so a word's neighbours lie within
two steps.  K-d trees over these points, one for each word length, find them: a search looks
into words of the same length, one letter shorter and one longer, and leaves out every box
that is too far away.  The order of the letters then decides.

An upper tree per length, grown on a bounded sample, deals the words into boxes that Spark
searches independently; a word also visits the other boxes within its reach.  Inside a box a
second tree goes on down to a few words.  Boxes that cannot be split further, such as
thousands of words of the same letters, are dealt into blocks of bounded size.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tasks import map_batches, table
from meterflow.session import checkpoint_root, ship_package, spread_by_key

LEAST_LETTERS = 7
LEAST_COUNT = 2
RATIO = 10
SAMPLE = 50_000  # words on which the upper trees are grown
BOX_WORDS = 5000  # expected in a box of the upper trees
_BLOCK = 20_000  # words of a box in one task
LEAF = 128  # words at the end of a search
_LONG = 64  # longer words share one tree
_SIZE, _MOST = 32, 250  # letters share 32 counts, which stop at 250; both only bring words closer
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_PART = 1 << 20  # letters of a text searched at once


# ---------------------------------------------------------------- words as points

@dataclass
class Words:
    """Words as code points one after another, with each word's start and length."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> "Words":
        sizes = np.array([len(w) for w in words], np.int64)
        return cls(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum(sizes) - sizes, sizes)

    def points(self) -> np.ndarray:
        """How often each letter occurs in each word."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        counts = np.bincount(owner * _SIZE + self.codes % _SIZE, minlength=len(self.sizes) * _SIZE)
        return np.minimum(counts, _MOST).reshape(-1, _SIZE).astype(np.int16)

    def ends(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The first and the last ``most`` (three or fewer) code points of each word, as one number each."""
        first, last = np.zeros((2, len(self.sizes)), np.int64)
        for k in range(most):
            first = first << 21 | self.codes[self.starts + k]
            last = last << 21 | self.codes[self.starts + self.sizes - 1 - k]
        return first, last

    def rows(self, some: np.ndarray, width: int) -> np.ndarray:
        """Code points of ``some`` words, one word a row, continued with -1."""
        at = np.arange(width)
        inside = at < self.sizes[some][:, None]
        places = np.minimum(self.starts[some][:, None] + at, max(0, len(self.codes) - 1))
        return np.where(inside, self.codes[places].astype(np.int64), -1)


def one_edit(left: Words, a: np.ndarray, right: Words, b: np.ndarray) -> np.ndarray:
    """Whether word ``a[i]`` becomes word ``b[i]`` by one inserted, deleted or replaced code point."""
    out = np.zeros(len(a), bool)
    sizes = np.maximum(left.sizes[a], right.sizes[b])
    near = np.flatnonzero(np.abs(left.sizes[a] - right.sizes[b]) <= 1)
    near = near[np.argsort(sizes[near], kind="stable")]
    while len(near):
        # As many pairs as fit into a few million letters.
        width = int(sizes[near[min(len(near), 50_000) - 1]])
        some = near[:max(1, min(50_000, 4_000_000 // max(1, width)))]
        width, near = int(sizes[some[-1]]), near[len(some):]
        x, y = left.rows(a[some], width + 1), right.rows(b[some], width + 1)
        longer = left.sizes[a[some]] > right.sizes[b[some]]
        x[longer], y[longer] = y[longer], x[longer].copy()  # the shorter word first
        differ = x != y
        before = np.cumsum(differ, axis=1) == 0  # up to the first difference
        moved = before[:, :-1] | (x[:, :-1] == y[:, 1:])
        alike = left.sizes[a[some]] == right.sizes[b[some]]
        out[some] = np.where(alike, differ.sum(axis=1) == 1, moved.all(axis=1))
    return out


# ---------------------------------------------------------------- k-d trees

@dataclass
class KdTree:
    """Inner nodes split one count at a value: up to it left, above it right.  Leaves are negative."""

    axis: list[int] = field(default_factory=list)
    value: list[int] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    low: np.ndarray | None = None  # the box of all points
    high: np.ndarray | None = None

    @classmethod
    def grow(cls, points: np.ndarray, most: int) -> tuple["KdTree", list[np.ndarray]]:
        """A tree whose leaves have ``most`` points, or more equal ones; and the points in each leaf."""
        tree, held, waiting = cls(), [], [(np.arange(len(points)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node = None
            if len(rows) > most:
                own = points[rows]
                axis = int(own.var(axis=0).argmax())
                column = own[:, axis]
                value = int(np.median(column))
                value = value if value < column.max() else value - 1
                left = column <= value
                if left.any() and not left.all():
                    node = len(tree.axis)
                    tree.axis.append(axis)
                    tree.value.append(value)
                    tree.below.append([0, 0])
                    waiting += [(rows[left], node, 0), (rows[~left], node, 1)]
            if node is None:
                node = -1 - tree.leaves
                tree.leaves += 1
                held.append(rows)
            if parent >= 0:
                tree.below[parent][side] = node
        return tree, held

    def reach(self, points: np.ndarray, distance: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf whose box lies within some points' ``distance``, with these points' numbers."""
        low = np.zeros(_SIZE, np.int16) if self.low is None else self.low
        high = np.full(_SIZE, _MOST, np.int16) if self.high is None else self.high
        off = np.maximum(low - points, 0) + np.maximum(points - high, 0)
        rows = np.flatnonzero(off.sum(axis=1) <= distance)
        waiting = [(0 if self.axis else -1, rows, off[rows].sum(axis=1), low, high)]
        while waiting:
            node, rows, far, low, high = waiting.pop()
            if not len(rows):
                continue
            if node < 0:
                yield -1 - node, rows
                continue
            axis, value = self.axis[node], self.value[node]
            own = points[rows, axis]
            now = np.maximum(low[axis] - own, 0) + np.maximum(own - high[axis], 0)
            for side in (0, 1):
                lowest, highest = low.copy(), high.copy()
                (highest if side == 0 else lowest)[axis] = value + side
                then = far - now + np.maximum(lowest[axis] - own, 0) + np.maximum(own - highest[axis], 0)
                near = then <= distance[rows]
                waiting.append((self.below[node][side], rows[near], then[near], lowest, highest))


def fold(points: np.ndarray) -> np.ndarray:
    """Points as 64 bits, two for each count: their differing bits never exceed the steps between them."""
    once, twice = (np.packbits(points >= k, axis=1, bitorder="little").view(np.uint32)[:, 0].astype(np.uint64) for k in (1, 2))
    return once | twice << np.uint64(32)


def reaches(lengths: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Steps within which a word of each length has its neighbours among words of lengths ``held``."""
    mixed = held.min() != held.max()
    return np.where(mixed | (lengths == held[0]), 2, 1)


def near_words(asking: list[str], held: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asking and a held word that are one edit apart, each pair once."""
    left, right = Words.of(asking), Words.of(held)
    points, distance = left.points(), reaches(left.sizes, right.sizes)
    own = right.points()
    tree, leaves = KdTree.grow(own, LEAF)
    tree.low, tree.high = own.min(axis=0), own.max(axis=0)
    a, b = fold(points), fold(own)
    # An edit leaves the word's beginning or its end as it was.
    same = min(3, int(min(left.sizes.min(), right.sizes.min())) // 2)
    (begins, ends), (own_begins, own_ends) = left.ends(same), right.ends(same)
    found, waiting, size = [(np.zeros(0, np.int64),) * 2], [], 0

    def check() -> None:
        x, y = (np.concatenate(side) for side in zip(*waiting))
        some = np.flatnonzero((begins[x] == own_begins[y]) | (ends[x] == own_ends[y]))
        x, y = x[some], y[some]
        good = one_edit(left, x, right, y)
        found.append((x[good], y[good]))
        waiting.clear()

    for leaf, rows in tree.reach(points, distance):
        for k in range(0, len(rows), 1000):
            some = rows[k:k + 1000]
            for j in range(0, len(leaves[leaf]), 1000):  # more than LEAF only if they are equal points
                others = leaves[leaf][j:j + 1000]
                x, y = np.nonzero(np.bitwise_count(a[some][:, None] ^ b[others]) <= distance[some][:, None])
                waiting.append((some[x], others[y]))
                size += len(x)
                if size > 200_000:
                    check()
                    size = 0
    if waiting:
        check()
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


# ---------------------------------------------------------------- on Spark

def _file(batches: Iterator[pa.RecordBatch], trees) -> Iterator[pa.RecordBatch]:
    """For each word the box that holds it, and all boxes it must search."""
    trees = trees.value
    for batch in batches:
        words = Words.of(batch.column(0).to_pylist())
        points, classes = words.points(), np.minimum(words.sizes, _LONG)
        lengths = np.minimum(words.sizes + np.array([[-1], [0], [1]]), _LONG)
        for length, (first, tree) in trees.items():
            for rows, holds in ((np.flatnonzero(classes == length), True), (np.flatnonzero((lengths == length).any(axis=0)), False)):
                distance = 0 if holds else 2 if length == _LONG else np.where(classes[rows] == length, 2, 1)
                for leaf, some in tree.reach(points[rows], np.broadcast_to(distance, len(rows))):
                    own = pa.array(rows[some])
                    yield pa.record_batch([batch.column(0).take(own), batch.column(1).take(own), pa.array(np.full(len(some), first + leaf)),
                                           pa.array(np.full(len(some), holds))], names=["word", "n", "box", "holds"])


def _nearest_forms(asking: pa.Table, held: pa.Table) -> pa.Table:
    """For each asking word its number of near words among those held, and the most frequent of them."""
    names, counts = held["word"].to_pylist(), held["n"].to_numpy()
    words = asking["word"].to_pylist()
    a, b = near_words(words, names) if words and names else (np.zeros(0, int),) * 2
    place = np.empty(len(names), np.int64)
    place[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))
    order = np.lexsort((place[b], -counts[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else np.zeros(0, int)
    return pa.table({"word": pa.array([words[k] for k in a[first]], pa.string()), "near": pa.array(np.diff(np.append(first, len(a)))),
                     "form": pa.array([names[k] for k in b[first]], pa.string()), "form_n": pa.array(counts[b[first]])})


def upper_trees(words: DataFrame) -> dict[int, tuple[int, KdTree]]:
    """Per length class the number of its first box and the tree over its boxes."""
    size = F.least(F.length("word"), F.lit(_LONG))
    held = {r["size"]: r["count"] for r in words.groupBy(size.alias("size")).count().collect()}  # at most _LONG rows
    total = max(1, sum(held.values()))
    drawn = words.select("word").where(F.pmod(F.xxhash64("word"), F.lit(total)) < SAMPLE).toPandas()["word"].tolist()  # about SAMPLE
    share = len(drawn) / total
    sample = Words.of(drawn)
    points, classes, out, first = sample.points(), np.minimum(sample.sizes, _LONG), {}, 0
    for length in sorted(held):
        tree, _ = KdTree.grow(points[classes == length], max(8, int(BOX_WORDS * share)))
        out[length] = first, tree
        first += tree.leaves
    return out


def group_spellings(words: DataFrame, ratio: float = RATIO) -> DataFrame:
    """Lead each word to the form that it seems to be a misspelling of.

    ``words`` has distinct ``word`` and its number of occurrences ``n``; other columns are not
    read, and null words take no part.  Two words are near if one edit apart.  Returns ``word``;
    ``form``, its near word of largest ``n`` (ties: the first in code point order) if that occurs
    ``ratio`` times as often or more, else null; ``root``, where following forms from the word ends;
    ``n``; ``n_near``, its number of near words; and ``form_n``, the ``n`` of ``form``.
    """
    spark = words.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    words = words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")).checkpoint()
    trees = spark.sparkContext.broadcast(upper_trees(words))
    filed = map_batches(words, partial(_file, trees=trees), "word string, n long, box long, holds boolean").checkpoint()
    blocks = filed.groupBy("box").agg(F.ceil(F.count_if("holds") / _BLOCK).cast("int").alias("held_blocks"),
                                      F.ceil(F.count_if(~F.col("holds")) / _BLOCK).cast("int").alias("asking_blocks"))
    # Each block of a box's words meets each block of the words that search it once.
    dealt = filed.join(blocks.where("held_blocks > 0 AND asking_blocks > 0"), "box")
    other = lambda name: F.explode(F.sequence(F.lit(0), F.col(f"{name}_blocks") - 1)).alias(name)
    own = lambda name: F.pmod(F.xxhash64("word"), F.col(f"{name}_blocks")).cast("int").alias(name)
    asking = dealt.where("NOT holds").select("word", "n", "box", own("asking"), other("held"))
    # Columns of their own keep the two sides apart.
    held = dealt.where("holds").select(*[F.col(c).alias(c) for c in ("word", "n", "box")], own("held"), other("asking"))
    cell = ["box", "asking", "held"]
    found = (spread_by_key(asking, cell).groupBy(*cell).cogroup(spread_by_key(held, cell).groupBy(*cell))
             .applyInArrow(_nearest_forms, "word string, near long, form string, form_n long"))
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"),
                                     F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    enough = -F.col("best.less") >= F.col("n") * ratio
    formed = words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")).checkpoint()
    return formed.join(roots(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(formed: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` ends.  Every turn doubles the steps taken."""
    ends = formed.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved")).checkpoint()
        if further.where("moved").isEmpty():
            return ends
        ends = further.drop("moved")


# ---------------------------------------------------------------- words of documents

_LETTERS = "[a-zÀ-ÿ]"


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts that end between words."""
    at, gap = 0, re.compile(f"[^{_LETTERS[1:]}")
    while at < len(text):
        end = gap.search(text, at + _PART)
        end = end.end() if end else len(text)
        yield text[at:end]
        at = end


def _count(batches: Iterator[pa.RecordBatch], letters: int, drop_one_in: int) -> Iterator[pa.RecordBatch]:
    run, counts = re.compile(f"{_LETTERS}{{{letters},}}"), Counter()

    def flush() -> pa.RecordBatch:
        out = pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
            own = Counter()
            for part in _parts((text.as_py() or b"").translate(_LOWER).decode()):
                own.update(run.findall(part))
            name = f"{'' if doc_id is None else doc_id}:".encode()
            before = zlib.crc32(name)
            for word, n in own.items():
                mark = zlib.crc32(word.encode(), before) if drop_one_in else 1
                if drop_one_in and mark % drop_one_in == 0:
                    at = mark % len(word)
                    word = word[:at] + word[at + 1:]
                    if len(word) < letters:
                        continue
                counts[word] += n
            if len(counts) > 500_000:
                yield flush()
    yield flush()


def count_words(docs: DataFrame, letters: int = LEAST_LETTERS, least: int = LEAST_COUNT, drop_one_in: int = 0) -> DataFrame:
    """``word`` and ``n`` for runs of Latin letters in ``text`` with ``letters`` or more that occur ``least`` times.

    Only A to Z are lower-cased.  ``docs`` needs ``doc_id`` and ``text``; null text has no words.
    ``drop_one_in`` makes typing errors on purpose, to see whether they are found: of about one in
    so many words per document, chosen by checksum, one letter is left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (map_batches(texts, partial(_count, letters=letters, drop_one_in=drop_one_in), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long words of the documents, some misspelt on purpose, and the forms they lead to.  See ``group_spellings``."""
    return group_spellings(count_words(table(spark, data_dir, "documents"), drop_one_in=31))
