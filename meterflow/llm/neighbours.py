"""Approximate nearest neighbours from a hierarchical k-means tree.

The tree's centroids are fitted on a bounded sample and shared with all tasks; every vector
is filed in one leaf.  A query walks the tree best bin first: a priority queue always opens
the branch whose centroid scores highest, and hands out leaves in that order.  How many
leaves to visit is calibrated: the true neighbours of some queries are found by
brute force over all vectors, and visits widen until the wanted share of them is reached.

Leaves and their queries are split into blocks of bounded size, and of equal vectors only as
many as one result can hold are searched, so no group ends up in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tasks import map_batches, table
from meterflow.session import checkpoint_root, ship_package

NEIGHBOURS = 20
QUERY_STEP = 20
RECALL = 0.97
SAMPLE = 20_000  # vectors that the tree is fitted on
CALIBRATION = 200  # queries whose true neighbours are looked up
LEAF_VECTORS = 2000  # a leaf is not split further below about this size, so that visits stay few
_BRANCHES, _LEAF, _BLOCK = 8, 40, 20_000


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of doubles; a vector of fewer than ``size`` components is continued with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat, ends = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), size))
    out[np.arange(size)[None, :] < ends[:, None]] = flat
    return out


@dataclass
class Tree:
    """Inner nodes' children: ``centres`` per node, and ``below``: a node's number or -1 - leaf."""

    centres: list[np.ndarray]
    below: list[np.ndarray]
    leaves: int

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the nearest centroids."""
        leaf, rest = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while rest:
            node, rows = rest.pop()
            centres = self.centres[node]
            near = (vectors[rows] @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
            for child, to in enumerate(self.below[node].tolist()):
                own = rows[near == child]
                if to < 0:
                    leaf[own] = -1 - to
                elif len(own):
                    rest.append((to, own))
        return leaf

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which best-bin-first search reaches them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            for score, to in zip((self.centres[node] @ query).tolist(), self.below[node].tolist()):
                heapq.heappush(queue, (-score, to))


def grow(sample: np.ndarray, leaf: int = _LEAF, seed: int = 5) -> Tree:
    """Split the sample by k-means, and each part again, until parts have ``leaf`` rows or fewer."""
    rng, tree = np.random.default_rng(seed), Tree([np.zeros((1, sample.shape[1]))], [np.array([-1])], 1)
    if len(sample) <= leaf:
        return tree
    tree, waiting = Tree([], [], 0), [(sample, None, 0)]
    while waiting:
        rows, parent, slot = waiting.pop()
        centres = rows[rng.choice(len(rows), min(_BRANCHES, len(rows)), replace=False)]
        for _ in range(12):
            near = (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
            full = np.unique(near)
            centres = np.stack([rows[near == k].mean(axis=0) for k in full])
        near = (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        node = len(tree.centres)
        if parent is not None:
            tree.below[parent][slot] = node
        tree.centres.append(centres)
        tree.below.append(np.zeros(len(centres), np.int64))
        for k in range(len(centres)):
            own = rows[near == k]
            if leaf < len(own) < len(rows):
                waiting.append((own, node, k))
            else:
                tree.below[node][k] = -1 - tree.leaves
                tree.leaves += 1
    return tree


def best(queries: np.ndarray, vectors: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of query and vector, and inner product, of at least each query's ``keep`` best.

    Equal vectors must score alike wherever they stand, so pairs are scored again row by row.
    """
    scores = queries @ vectors.T
    if vectors.shape[0] > keep:
        edge = np.partition(scores, -keep, axis=1)[:, -keep]
        q, v = np.nonzero(scores >= (edge - 1e-9 * (1 + np.abs(edge)))[:, None])
    else:
        q, v = (x.ravel() for x in np.indices(scores.shape))
    return q, v, (queries[q] * vectors[v]).sum(axis=1)


def _file(batches: Iterator[pa.RecordBatch], tree, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaf = tree.value.file(matrix(batch.column(1), size))
        yield pa.record_batch([*batch.columns, pa.array(leaf)], names=["vec_id", "embedding", "leaf"])


def leaves_for(query: np.ndarray, tree: Tree, filled: np.ndarray, visits: int, keep: int) -> list[int]:
    """The first ``visits`` leaves, and more until they hold ``keep`` vectors; ``filled`` has the vectors per leaf."""
    out, held = [], 0
    for leaf in tree.visit(query):
        if len(out) >= visits and held >= keep:
            break
        out.append(leaf)
        held += filled[leaf]
    return out


def _route(batches: Iterator[pa.RecordBatch], tree, sample, filled: np.ndarray, size: int, visits: int,
           keep: int) -> Iterator[pa.RecordBatch]:
    """Leaves to visit, and the least score that can matter: the sample has ``keep`` as good in these leaves.

    Sample vectors in other leaves set no limit, since the search does not return them.
    """
    vectors, filed = sample.value
    for batch in batches:
        queries = matrix(batch.column(1), size)
        found = [leaves_for(q, tree.value, filled, visits, keep) for q in queries]
        least = np.full(len(batch), -np.inf)
        for k in range(0, len(batch) if len(vectors) >= keep else 0, 200):
            scores = queries[k:k + 200] @ vectors.T
            visited = np.zeros((len(scores), len(filled)), bool)
            for row, leaves in zip(visited, found[k:k + 200]):
                row[leaves] = True
            scores[~visited[:, filed]] = -np.inf
            edge = np.partition(scores, -keep, axis=1)[:, -keep]
            least[k:k + 200] = edge - 1e-9 * (1 + np.abs(edge))
        yield pa.record_batch([*batch.columns, pa.array(found, pa.list_(pa.int64())), pa.array(least)],
                              names=["query", "embedding", "leaves", "least"])


def _brute_force(batches: Iterator[pa.RecordBatch], queries, size: int, keep: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 10_000):
            part = batch.slice(k, 10_000)
            q, v, score = best(queries.value, matrix(part.column(1), size), keep)
            yield pa.record_batch([pa.array(q), part.column(2).take(pa.array(v)), pa.array(score)], names=["q", "leaf", "score"])


def _search(queries: pa.Table, vectors: pa.Table, size: int, keep: int) -> pa.Table:
    """The best of one block of vectors for one block of queries."""
    out = []
    found = matrix(vectors["embedding"], size) if len(vectors) else None
    for k in range(0, len(queries) if len(vectors) else 0, 1000):
        part = queries.slice(k, 1000)
        q, v, score = best(matrix(part["embedding"], size), found, keep)
        good = score >= part["least"].to_numpy()[q]
        q, v, score = q[good], v[good], score[good]
        out.append(pa.table({"query": part["query"].take(pa.array(q)), "vec_id": vectors["vec_id"].take(pa.array(v)),
                             "score": pa.array(score)}))
    return pa.concat_tables(out) if out else pa.table({"query": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                                                      "score": pa.array([], pa.float64())})


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``neighbours`` rows of largest inner product found for each query, nearest first.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are not read.  ``is_query``
    chooses the queries, which are searched against all other rows.  Vectors that are null,
    zero or not finite take no part.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    keep = neighbours + 1  # one more, for a query that finds itself
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          is_query.alias("asks")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    same = Window.partitionBy("embedding").orderBy("vec_id")
    searched = (rows.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= keep)
                .select("vec_id", "embedding"))
    draw = lambda df: df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()  # bounded by SAMPLE
    drawn = draw(searched)
    share = len(drawn) / max(1, searched.count())
    tree = grow(matrix(drawn["embedding"], size), max(_LEAF, int(LEAF_VECTORS * share)))
    shared = spark.sparkContext.broadcast(tree)
    filed = map_batches(searched, partial(_file, tree=shared, size=size),
                        "vec_id long, embedding array<double>, leaf long").checkpoint()
    asked = rows.where("asks").groupBy("embedding").agg(F.min("vec_id").alias("query")).select("query", "embedding")

    some = matrix(asked.orderBy(F.xxhash64("query"), "query").limit(CALIBRATION).toArrow()["embedding"], size)
    visits = 1
    if len(some):
        step = partial(_brute_force, queries=spark.sparkContext.broadcast(some), size=size, keep=keep)
        first = Window.partitionBy("q").orderBy(F.desc("score"))
        true = (map_batches(filed, step, "q long, leaf long, score double")
                .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= keep).toPandas())  # CALIBRATION * keep rows
        order = [{leaf: at for at, leaf in enumerate(tree.visit(q), 1)} for q in some]
        needed = np.sort([order[q][leaf] for q, leaf in zip(true["q"], true["leaf"])])
        visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)])

    filled = np.zeros(tree.leaves, np.int64)
    for row in filed.groupBy("leaf").count().collect():  # one row per leaf
        filled[row["leaf"]] = row["count"]
    drawn = draw(filed)
    sample = spark.sparkContext.broadcast((matrix(drawn["embedding"], size), drawn["leaf"].to_numpy()))
    routed = map_batches(asked, partial(_route, tree=shared, sample=sample, filled=filled, size=size, visits=visits, keep=keep),
                         "query long, embedding array<double>, leaves array<long>, least double").checkpoint()
    routed = routed.select("query", "embedding", "least", F.explode("leaves").alias("leaf"))
    blocks = (filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("v_blocks"))
              .join(routed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("q_blocks")), "leaf"))
    # Each block of a leaf's vectors meets each block of its queries once.
    spread = lambda df, key, own, other: (df.join(blocks, "leaf").withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}_blocks")).cast("int"))
                                          .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))))
    left = spread(routed, "query", "q", "v").select("leaf", "q", "v", "query", "embedding", "least")
    right = spread(filed, "vec_id", "v", "q").select("leaf", "q", "v", "vec_id", "embedding")

    def search(queries: pa.Table, found: pa.Table) -> pa.Table:
        return _search(queries, found, size, keep)

    pairs = (left.groupBy("leaf", "q", "v").cogroup(right.groupBy("leaf", "q", "v"))
             .applyInArrow(search, "query long, vec_id long, score double"))
    nearest_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = pairs.withColumn("nth", F.row_number().over(nearest_first)).where(F.col("nth") <= keep)
    # Queries with equal vectors share one search.
    alike = rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").join(asked, "embedding")
    own = Window.partitionBy("query_id").orderBy("nth")
    return (alike.select("query_id", "query").join(top, "query").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding.  See ``nearest``."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
