"""Exact top-k search by inner product with MaxScore.

Components are terms: a posting list holds the rows in which a component is not zero, with
their weights.  A shard knows each term's highest possible contribution to a query.  As soon
as the query has enough results, the terms of lowest bounds whose sum cannot reach the worst
of them are non-essential: only the other, essential lists are traversed.  Rows that could still
get in are then probed for the remaining terms, highest bound first, and dropped once what is
left cannot lift them.  No row that belongs to the result is ever dropped.

Rows are dealt into groups of shards and queries into blocks, and every block meets every
group once.  Within a group the results so far carry over from shard to shard; the groups'
results are merged at the end.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.neighbours import matrix
from meterflow.llm.tasks import table
from meterflow.session import checkpoint_root, ship_package, spread_by_key

RESULTS = 20
QUERY_STEP = 20
LEVELS = 64  # a component's weight is that many times its value, rounded down
SHARD = 4096  # rows with posting lists of their own
GROUP, BLOCK = 16_384, 4096  # rows and queries that meet in one task
REST = 0.3  # of the worst result's score, what non-essential terms may add; less means fewer rows to probe
_PROBED = 8  # terms looked up before weighing up again
_TOGETHER = 256  # queries that traverse a shard at once
_LARGEST = 1 << 23  # weights stop there, which keeps sums of hundreds of products exact


class Shard:
    """Posting lists of some rows, which are in ascending order of id: per term, each row's weight."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray) -> None:
        self.ids, self.lists = ids, np.ascontiguousarray(weights.T)
        self.high, self.low = np.maximum(weights.max(axis=0), 0), np.minimum(weights.min(axis=0), 0)

    def search(self, queries: np.ndarray, least: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of query and row, and score, of all rows that score the query's ``least`` or more.

        Queries whose ``least`` is still unknown (minus infinity) get their ``keep`` best and those equal to the last.
        """
        size = queries.shape[1]
        bounds = np.maximum(queries * self.high, queries * self.low)
        terms = np.argsort(-bounds, axis=1, kind="stable")
        # What the terms from each place on can add, highest bound first.
        left = np.take_along_axis(bounds, terms, axis=1)[:, ::-1].cumsum(axis=1)[:, ::-1]
        left = np.hstack([left, np.zeros((len(queries), 1))])
        essential = np.where(least > 0, (left >= REST * least[:, None]).sum(axis=1), size).clip(0, size)
        place = np.empty_like(terms)
        np.put_along_axis(place, terms, np.broadcast_to(np.arange(size), terms.shape), axis=1)
        score = (queries * (place < essential[:, None])) @ self.lists  # traverse the essential lists
        bar = least - left[np.arange(len(queries)), essential]
        new = np.flatnonzero(np.isinf(least))
        if len(new):
            bar[new] = np.partition(score[new], -keep, axis=1)[:, -keep] if keep < len(self.ids) else -np.inf
        query, row = np.nonzero(score >= bar[:, None])
        score = score[query, row]
        for k in range(0, size - int(essential.min(initial=size)), _PROBED):
            at = essential[query][:, None] + np.arange(k, k + _PROBED)
            some = terms[query[:, None], np.minimum(at, size - 1)]
            score = score + np.where(at < size, queries[query[:, None], some] * self.lists[some, row[:, None]], 0).sum(axis=1)
            good = score + left[query, np.minimum(at[:, -1] + 1, size)] >= least[query]
            query, row, score = query[good], row[good], score[good]
        return query, row, score


def find(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, keep: int,
         shard: int = SHARD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` best rows of each query: number of the query, id and score, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    shards = [Shard(ids[part], rows[part]) for part in (order[k:k + shard] for k in range(0, len(order), shard))]
    repeats = keep + int(np.unique(ids, return_counts=True)[1].max(initial=1))  # a query's own rows do not count
    out = [(np.zeros(0, np.int64),) * 3]
    for first in range(0, len(queries), _TOGETHER):
        asked, own = queries[first:first + _TOGETHER], query_ids[first:first + _TOGETHER]
        least, best = np.full(len(asked), -np.inf), [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for part in shards:
            query, row, score = part.search(asked, least, repeats)
            other = part.ids[row] != own[query]
            best = [np.append(a, b[other]) for a, b in zip(best, (query, part.ids[row], score))]
            by = np.lexsort((best[1], -best[2], best[0]))
            query = best[0][by]
            nth = np.arange(len(query)) - np.searchsorted(query, query)
            best = [a[by[nth < keep]] for a in best]
            full = nth == keep - 1
            least[query[full]] = best[2][np.searchsorted(best[0], query[full]) + keep - 1]
        out.append((best[0] + first, best[1], best[2].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out))


def weigh(vectors: pa.ChunkedArray, size: int, levels: int) -> np.ndarray:
    """Weights of the vectors' components, whole numbers."""
    return np.clip(np.floor(matrix(vectors, size) * levels), -_LARGEST, _LARGEST)


def _meet(asked: pa.Table, held: pa.Table, keep: int, levels: int) -> pa.Table:
    """The best of one group of rows for one block of queries."""
    size = max([0, *(t["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0) for t in (asked, held))])
    query_ids = asked["id"].to_numpy()
    number, ids, score = (np.zeros(0, np.int64),) * 3
    if len(asked) and len(held):
        number, ids, score = find(weigh(asked["vector"], size, levels), query_ids, weigh(held["vector"], size, levels),
                                  held["id"].to_numpy(), keep)
    return pa.table({"query_id": query_ids[number], "vec_id": ids, "score": score})


def top_scores(vectors: DataFrame, is_query: Column, keep: int = RESULTS, levels: int = LEVELS) -> DataFrame:
    """The ``keep`` rows of highest inner product for each query, in whole numbers, best first.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are not read.  A component counts
    as ``levels`` times its value, rounded down.  ``is_query`` chooses the queries, which are
    searched against all rows of another vec_id.  Weights beyond 2 ** 23 count as that.  Vectors that are null or hold a null or
    non-finite component take no part, nor do rows without a vec_id; a shorter vector is continued
    with zeros.  Repeated rows count each as a candidate, and once as a query.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the smaller vec_id.
    """
    checkpoint_root(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                           F.coalesce(finite, F.lit(False)).alias("finite")).where("finite AND id IS NOT NULL"))
    held, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    groups, blocks = -(-held // GROUP) or 1, -(-asked // BLOCK) or 1
    own = lambda n, name: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    queries = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector")).select("id", "vector", own(blocks, "block"), every(groups, "group"))
    rows = rows.select("id", "vector", own(groups, "group"), every(blocks, "block"))
    cell = ["block", "group"]

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _meet(asked, held, keep, levels)

    found = (spread_by_key(queries, cell).groupBy(*cell).cogroup(spread_by_key(rows, cell).groupBy(*cell))
             .applyInArrow(meet, "query_id long, vec_id long, score long"))
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= keep)
            .select("query_id", "rank", "vec_id", "score"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, in whole numbers.  See ``top_scores``."""
    return top_scores(table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
