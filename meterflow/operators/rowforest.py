"""Isolation forests over series of any length, scored by all tasks.

A meter's raw readings can be far more than one task holds.  Its forest only needs a few
hundred rows per tree, so the trees are grown from a bounded pool of rows, drawn by hash.  The
forest is then dealt to blocks of the meter's rows, which are scored side by side, and the
threshold is an exact quantile over all blocks.  Everything follows from the rows alone:
neither their order nor their partitioning changes a flag.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.iforest import average_path, grow_forest, key_seed, path_lengths
from meterflow.operators.quantiles import exact_quantiles, join_spread
from meterflow.session import checkpoint_root, ship_package, spread_by_key, stored

POOL = 25_600  # rows of a series from which its trees are grown: as many as they use without sharing
BLOCK = 100_000  # rows of a series in one task
_SHARES = 1 << 30
_AT_ONCE = 10_000  # rows that walk all trees together

FOREST = "feature array<int>, threshold array<double>, left array<int>, right array<int>, size array<double>, drawn int"


def score_rows(rows: DataFrame, key: str, features: Sequence[str], order: Sequence[str] = (), n_trees: int = 100,
               max_samples: int = 256, min_rows: int = 1, seed: int = 42) -> DataFrame:
    """Add ``anomaly_score`` to the rows of each series ``key`` with ``min_rows`` rows or more; others are left out.

    ``features`` must not be null.  Columns in ``order`` tell rows apart that are alike in all features.
    """
    spark, features = rows.sparkSession, list(features)
    checkpoint_root(spark)
    ship_package(spark)
    # Spark knows the size of stored tables: one row per series is broadcast, and the readings stay where they are.
    sizes = stored(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") >= min_rows), "series-sizes")
    marked = rows.withColumn("_mark", F.xxhash64(F.lit(seed), *order, *features)).join(sizes, key)

    def grow(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(["_mark", *features])[features].to_numpy(dtype=float)
        drawn = min(max_samples, len(x))
        rng = np.random.default_rng(key_seed(seed, group))
        samples = np.stack([rng.choice(len(x), drawn, replace=False) for _ in range(n_trees)])
        forest = grow_forest(x, samples, rng, math.ceil(math.log2(drawn)) if drawn > 1 else 0)
        return pd.DataFrame({key: [group[0]], **{n: [part] for n, part in zip(("feature", "threshold", "left", "right", "size"), forest)},
                             "drawn": [drawn]})

    # A few more than wanted are drawn by share, so that only these are ranked.
    some = F.pmod("_mark", F.lit(_SHARES)) < F.lit(1.1 * POOL * _SHARES) / F.col("_m")
    first = Window.partitionBy(key).orderBy("_mark", *features)
    pool = marked.where(some).select(key, "_mark", *features, F.row_number().over(first).alias("_nth")).where(F.col("_nth") <= POOL)
    name = rows.schema[key].dataType.simpleString()
    forests = spread_by_key(pool.drop("_nth"), [key]).groupBy(key).applyInPandas(grow, f"`{key}` {name}, {FOREST}")
    last = F.ceil(F.col("_m") / BLOCK).cast("int") - 1
    forests = forests.join(sizes, key).withColumn("_block", F.explode(F.sequence(F.lit(0), last)))
    blocks = marked.withColumn("_block", F.pmod(F.xxhash64("_mark"), last + 1).cast("int")).drop("_m", "_mark")

    def score(part: pd.DataFrame, grown: pd.DataFrame) -> pd.DataFrame:
        part = part.drop(columns="_block")
        if part.empty or grown.empty:
            return part.iloc[:0].assign(anomaly_score=np.zeros(0))
        tree, drawn = grown.iloc[0], int(grown["drawn"].iloc[0])
        forest = tuple(np.asarray(tree[n]) for n in ("feature", "threshold", "left", "right", "size"))
        x, usual = part[features].to_numpy(dtype=float), float(average_path(drawn)) or 1.0
        paths = [path_lengths(x[k:k + _AT_ONCE], forest, n_trees, drawn).mean(axis=0) for k in range(0, len(x), _AT_ONCE)]
        return part.assign(anomaly_score=np.power(2.0, -np.concatenate(paths) / usual))

    schema = T.StructType([*rows.schema.fields, T.StructField("anomaly_score", T.DoubleType())])
    cell = [key, "_block"]
    return (spread_by_key(blocks, cell).groupBy(*cell).cogroup(spread_by_key(forests, cell).groupBy(*cell))
            .applyInPandas(score, schema))


def unusual_rows(rows: DataFrame, key: str, features: Sequence[str], order: Sequence[str] = (), contamination: float = 0.01,
                 min_rows: int = 10, **forest) -> DataFrame:
    """Rows whose score lies above their series' ``1 - contamination`` quantile, and the feature that is furthest off.

    ``channel`` lies most sample standard deviations from the series' mean (ties: the first by
    name) and ``deviation`` is that number, negative below the mean.
    """
    scored = stored(score_rows(rows, key, features, order, min_rows=min_rows, **forest), "scored-rows")
    cut = stored(exact_quantiles(scored, [key], "anomaly_score", {"_cut": 1 - contamination}).select(key, "_cut"), "series-cuts")
    flagged = scored.join(cut, key).where(F.col("anomaly_score") > F.col("_cut")).drop("_cut")
    usual = scored.groupBy(key).agg(*[
        F.when(F.min(c) < F.max(c), F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"))).alias(f"_{c}") for c in features])
    off = lambda c: (F.col(c) - F.col(f"_{c}.mean")) / F.col(f"_{c}.std")
    furthest = F.array_max(F.array(*[
        F.when(F.col(f"_{c}").isNotNull(), F.struct(F.abs(off(c)).alias("by"), F.lit(-k).alias("first"), F.lit(c).alias("channel"),
                                                    off(c).alias("deviation"))) for k, c in enumerate(sorted(features))]))
    return (join_spread(flagged, usual, [key]).withColumn("_off", furthest)
            .select(*rows.columns, "anomaly_score", "_off.channel", "_off.deviation"))
