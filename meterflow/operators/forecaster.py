"""Boosted-tree forecasters: many models fitted at once, on data of any size.

``fit_models`` fits one model per ``Job``, each on its own part of the rows (a cross-validation
fold, say).  Models whose rows fit into a task are fitted side by side, one Spark task each.
Beyond that all models grow together over all tasks: one Spark pass per tree level sums up
the histograms of every open model, and the driver, which sees only these sums, picks the
splits.  Both ways give the same trees, because residuals are summed exactly (see
``meterflow.operators.trees``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators import trees
from meterflow.operators.trees import Boosted, BoostSettings, Growth, Split, Tree, TreeEnsemble
from meterflow.session import checkpoint_root, ship_package

#: Rows of one model that a task may hold; some 250 bytes each while they are loaded, 60 later.
ROWS_IN_TASK = 2_000_000
#: Rounds after which a distributed fit stores the models' predictions, so that it only adds later trees.
STORED_ROUNDS = 16

NODE_SCHEMA = ("fit int, tree int, node int, feature int, threshold double, left int, right int, value double, gain double")


@dataclass(frozen=True)
class Job:
    """One model to fit: its settings and the ``part`` of the rows it learns from."""

    settings: BoostSettings
    part: int = 0
    patience: int | None = None


def fit_models(rows: DataFrame, features: Sequence[str], target: str, jobs: Sequence[Job], with_trees: bool = True,
               rows_in_task: int | None = None) -> list[Boosted]:
    """Fit all ``jobs``.

    ``rows`` has the features, the target, ``part`` and ``held`` (true: not learned from, only
    used to measure errors and, with patience, to stop).  Rows with a null in one of them are
    left out.  ``with_trees=False`` returns errors only.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    columns = [F.col(c).cast("double") for c in (*features, target)]
    data = (rows.dropna(subset=[*features, target])
            .select(F.col("part").cast("int").alias("part"), F.col("held").alias("held"), F.array(*columns).alias("x"),
                    F.xxhash64(*columns).alias("mark")).persist())
    sizes = {r["part"]: r for r in data.groupBy("part").agg(
        F.count_if(~F.col("held")).alias("train"), F.count_if("held").alias("valid"),
        F.max(F.when(~F.col("held"), F.abs(F.element_at("x", -1)))).alias("largest")).collect()}  # one row per part
    for job in jobs:
        if job.part not in sizes or not sizes[job.part]["train"]:
            raise ValueError(f"no rows to learn from in part {job.part}")
        if job.patience is not None and not sizes[job.part]["valid"]:
            raise ValueError(f"no rows to measure errors on in part {job.part}")
    most = max(r["train"] + r["valid"] for r in sizes.values())
    if most <= (ROWS_IN_TASK if rows_in_task is None else rows_in_task):
        out = _side_by_side(data, len(features), jobs, with_trees)
    else:
        out = _all_together(data, len(features), jobs, sizes)
    data.unpersist()
    return out


def fit(rows: DataFrame, features: Sequence[str], target: str, settings: BoostSettings, held=None,
        patience: int | None = None) -> Boosted:
    """Fit one model; ``held`` is a condition for rows that are only used to measure errors."""
    held = F.lit(False) if held is None else held
    return fit_models(rows.withColumns({"part": F.lit(0), "held": held}), features, target, [Job(settings, 0, patience)])[0]


# ---------------------------------------------------------------- one task per model

def node_rows(number: int, ensemble: TreeEnsemble) -> pd.DataFrame:
    """An ensemble as a table of nodes; tree -1 holds its base."""
    parts = [pd.DataFrame({"tree": [-1], "node": 0, "feature": -1, "threshold": 0.0, "left": -1, "right": -1,
                           "value": ensemble.base, "gain": 0.0})]
    parts += [pd.DataFrame({"tree": k, "node": np.arange(len(t.feature)), "feature": t.feature, "threshold": t.threshold,
                            "left": t.left, "right": t.right, "value": t.value, "gain": t.gain}) for k, t in enumerate(ensemble.trees)]
    out = pd.concat(parts, ignore_index=True)
    out.insert(0, "fit", number)
    return out


def from_node_rows(nodes: pd.DataFrame) -> TreeEnsemble:
    nodes = nodes.sort_values(["tree", "node"])
    base = float(nodes["value"].iloc[0])
    names = ("feature", "threshold", "left", "right", "value", "gain")
    return TreeEnsemble(base, [Tree(*(part[c].to_numpy() for c in names)) for tree, part in nodes.groupby("tree") if tree >= 0])


def _side_by_side(data: DataFrame, n_features: int, jobs: Sequence[Job], with_trees: bool) -> list[Boosted]:
    spark = data.sparkSession
    whole, real = pa.int32(), pa.float64()
    schema = pa.schema({"fit": whole, "tree": whole, "node": whole, "feature": whole, "threshold": real, "left": whole,
                        "right": whole, "value": real, "gain": real})

    def one(key: tuple, rows: pa.Table) -> pa.Table:
        number = key[0].as_py()
        job = jobs[number]
        x = np.concatenate([part.flatten().to_numpy() for part in rows["x"].chunks]).reshape(len(rows), -1)
        held, marks = rows["held"].to_numpy(), rows["mark"].to_numpy()
        found = trees.boost(x[:, :-1], x[:, -1], held, marks, job.settings, job.patience)
        nodes = node_rows(number, found.ensemble if with_trees else TreeEnsemble(found.ensemble.base, []))
        # The errors of round k stand in rows of tree -2.
        errors = pd.DataFrame({"fit": number, "tree": -2, "node": np.arange(len(found.squared)), "feature": -1, "threshold": 0.0,
                               "left": -1, "right": -1, "value": found.squared, "gain": found.absolute})
        return pa.Table.from_pandas(pd.concat([errors, nodes], ignore_index=True), schema, preserve_index=False)

    fits = F.broadcast(spark.createDataFrame([(k, j.part) for k, j in enumerate(jobs)], "fit int, part int"))
    dealt = data.join(fits, "part").repartition(4 * len(jobs), "fit")
    found = dealt.groupBy("fit").applyInArrow(one, NODE_SCHEMA).toPandas()  # rounds x leaves x models
    sizes = {(r["part"], r["held"]): r["count"] for r in data.groupBy("part", "held").count().collect()}
    out = []
    for k, job in enumerate(jobs):
        own = found[found["fit"] == k]
        errors = own[own["tree"] == -2].sort_values("node")
        out.append(Boosted(from_node_rows(own[own["tree"] >= -1]), sizes.get((job.part, False), 0), sizes.get((job.part, True), 0),
                           errors["value"].tolist(), errors["gain"].tolist()))
    return out


# ---------------------------------------------------------------- all models over all tasks

@dataclass
class _Open:
    """What a pass must know about a model: trees not yet stored, and nodes whose rows to sum up."""

    job: Job
    edges: list[np.ndarray]
    unit: float
    round: int
    recent: list[Tree]
    growing: Tree | None = None  # its leaves' values number the wanted nodes; -1: not wanted
    wanted: int = 1


def _scores(scores: np.ndarray, recent: Sequence[Tree], x: np.ndarray) -> np.ndarray:
    for tree in recent:
        scores = scores + tree.value[tree.leaves(x)]
    return scores


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    width = len(batch.column(2)[0])
    x = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    scores = batch.column(4).flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
    return batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), x[:, :-1], x[:, -1], batch.column(3).to_numpy(), scores


def _sum_up(batches: Iterator[pa.RecordBatch], models: dict[int, _Open]) -> Iterator[pa.RecordBatch]:
    """Per model, wanted node and cell (feature and bin): summed residuals and rows; errors of held rows in cell -1."""
    held_sums = {}
    for batch in batches:
        if not len(batch):
            continue
        part, held, x, y, marks, scores = _columns(batch)
        for k, model in models.items():
            own = np.flatnonzero(part == model.job.part)
            if not len(own):
                continue
            settings, some = model.job.settings, x[own]
            score = _scores(scores[own, k], model.recent, some)
            off = y[own] - score
            n_features, size = x.shape[1], x.shape[1] * (trees.BINS + 1)
            sums, errors = held_sums.setdefault(k, (np.zeros((2, model.wanted * size), np.int64), np.zeros(2)))
            errors += [(off[held[own]] ** 2).sum(), np.abs(off[held[own]]).sum()]
            node = np.zeros(len(own), np.int64) if model.growing is None else model.growing.value[model.growing.leaves(some)].astype(np.int64)
            taken = np.flatnonzero(settings.sampled(marks[own], model.round) & ~held[own] & (node >= 0))
            cells = trees.to_bins(some[taken], model.edges) + np.arange(n_features) * (trees.BINS + 1) + node[taken][:, None] * size
            units = np.rint(off[taken] / model.unit)
            sums[0] += np.bincount(cells.ravel(), np.repeat(units, n_features), sums.shape[1]).astype(np.int64)
            sums[1] += np.bincount(cells.ravel(), minlength=sums.shape[1])
    for k, (sums, errors) in held_sums.items():
        at = np.flatnonzero(sums[1])
        yield pa.record_batch([pa.array(np.full(len(at) + 1, k, np.int32)), pa.array(np.append(at, -1)), pa.array(np.append(sums[0][at], 0)),
                               pa.array(np.append(sums[1][at], 0)), pa.array(np.append(np.zeros(len(at)), errors[0])),
                               pa.array(np.append(np.zeros(len(at)), errors[1]))], names=["fit", "cell", "sum", "n", "squared", "absolute"])


def _store(batches: Iterator[pa.RecordBatch], models: dict[int, _Open]) -> Iterator[pa.RecordBatch]:
    """Batches whose last column, the models' predictions, takes in the recent trees."""
    for batch in batches:
        if len(batch):
            part, _, x, _, _, scores = _columns(batch)
            scores = scores.copy()
            for k, model in models.items():
                own = np.flatnonzero(part == model.job.part)
                scores[own, k] = _scores(scores[own, k], model.recent, x[own])
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * scores.shape[1], scores.ravel())
            yield pa.record_batch([*batch.columns[:4], lists], names=batch.schema.names)


def _pass(state: DataFrame, models: dict[int, _Open], n_features: int) -> dict[int, tuple[np.ndarray, float, float]]:
    """Histograms (2, nodes, features, bins) of each model, and its squared and absolute errors on held rows."""
    sums = (state.mapInArrow(partial(_sum_up, models=models), "fit int, cell long, sum long, n long, squared double, absolute double")
            .groupBy("fit", "cell").agg(*[F.sum(c).alias(c) for c in ("sum", "n", "squared", "absolute")])
            .toPandas())  # models x wanted nodes x features x bins
    out = {}
    for k, model in models.items():
        own = sums[sums["fit"] == k]
        errors, own = own[own["cell"] < 0], own[own["cell"] >= 0]
        cells = np.zeros((2, model.wanted * n_features * (trees.BINS + 1)), np.int64)
        cells[:, own["cell"].to_numpy(np.int64)] = own[["sum", "n"]].to_numpy(np.int64).T
        out[k] = cells.reshape(2, model.wanted, n_features, -1), float(errors["squared"].sum()), float(errors["absolute"].sum())
    return out


def _candidates(growth: Growth) -> list[int] | None:
    """Continue ``growth`` best leaf first; the leaves whose children must be known to go on, or none at the end.

    All leaves that may still be split are named, so that one pass serves a whole level.
    """
    while (node := growth.next()) is not None:
        if 2 * node not in growth.known:
            room = growth.settings.num_leaves - len(growth.split) - 1
            waiting = sorted(growth.queue)[:room - 1]
            growth.open(node)
            return [node, *(n for gain, n in waiting if gain < 0 and 2 * n not in growth.known)]
        growth.split.add(node)
        growth.open(2 * node)
        growth.open(2 * node + 1)
    return None


def _probe(growth: Growth, leaves: Sequence[int]) -> Tree:
    """The tree with ``leaves`` split too; their children are numbered from 0 on, other leaves are -1."""
    wider = Growth(growth.settings, growth.edges, dict(growth.known), growth.split | set(leaves))
    order = [1]
    for node in order:
        order += [2 * node, 2 * node + 1] if node in wider.split else []
    for node in order:
        wider.known.setdefault(node, Split(0.0, 0, 0, 0, 0))
    tree, number = wider.tree(1.0), {2 * n + side: 2 * k + side for k, n in enumerate(leaves) for side in (0, 1)}
    tree.value = np.array([number.get(n, -1) for n in order], float)
    return tree


def _all_together(data: DataFrame, n_features: int, jobs: Sequence[Job], sizes: dict) -> list[Boosted]:
    share = F.array(*[F.lit(k / trees.BINS) for k in range(1, trees.BINS)])
    cuts = data.where(~F.col("held")).groupBy("part").agg(*[
        F.percentile_approx(F.col("x")[k], share, 100_000).alias(f"c{k}") for k in range(n_features)],
        *[F.max(F.col("x")[k]).alias(f"m{k}") for k in range(n_features)]).collect()  # one row per part
    edges = {r["part"]: [_below(np.unique(r[f"c{k}"]), r[f"m{k}"]) for k in range(n_features)] for r in cuts}
    units = {part: trees.unit_of(r["largest"] or 0.0) for part, r in sizes.items()}
    unit = F.create_map(*[F.lit(v) for pair in units.items() for v in pair])
    sums = {r["part"]: r["s"] for r in data.where(~F.col("held")).groupBy("part")
            .agg(F.sum(F.rint(F.element_at("x", -1) / unit[F.col("part")]).cast("long")).alias("s")).collect()}
    bases = [sums[j.part] * units[j.part] / sizes[j.part]["train"] for j in jobs]
    state = data.select("part", "held", "x", "mark", F.array(*[F.lit(float(b)) for b in bases]).alias("scores")).checkpoint()
    out = [Boosted(TreeEnsemble(float(b), []), sizes[j.part]["train"], sizes[j.part]["valid"], [], []) for b, j in zip(bases, jobs)]
    models = {k: _Open(j, edges[j.part], units[j.part], 0, []) for k, j in enumerate(jobs)}
    while models:
        growths, wanted = {}, {k: replace(m, growing=None, wanted=1) for k, m in models.items()}
        for k, (sums, squared, absolute) in _pass(state, wanted, n_features).items():
            model, found = models[k], out[k]
            if model.round and found.n_valid:  # errors of the trees so far
                found.squared.append(squared / found.n_valid)
                found.absolute.append(absolute / found.n_valid)
            settings = model.job.settings
            if model.round == settings.n_estimators or found.squared and trees.stops(found.squared, model.job.patience):
                del models[k]
                continue
            growths[k] = Growth(settings, model.edges)
            growths[k].learn(1, trees.best_splits(*sums, settings, settings.features(n_features, model.round))[0])
            growths[k].open(1)
        while wanted := {k: leaves for k, g in growths.items() if (leaves := _candidates(g))}:
            asked = {k: replace(models[k], growing=_probe(growths[k], leaves), wanted=2 * len(leaves)) for k, leaves in wanted.items()}
            for k, (sums, _, _) in _pass(state, asked, n_features).items():
                settings = models[k].job.settings
                best = trees.best_splits(*sums, settings, settings.features(n_features, models[k].round))
                for at, leaf in enumerate(wanted[k]):
                    growths[k].learn(2 * leaf, best[2 * at])
                    growths[k].learn(2 * leaf + 1, best[2 * at + 1])
        for k, growth in growths.items():
            model, tree = models[k], growth.tree(models[k].unit)
            out[k].ensemble.trees.append(tree)
            model.recent.append(tree)
            model.round += 1
        if any(len(m.recent) >= STORED_ROUNDS for m in models.values()):
            state = state.mapInArrow(partial(_store, models=models), state.schema).checkpoint()
            for model in models.values():
                model.recent = []
    return out


def _below(values: np.ndarray, largest: float) -> np.ndarray:
    return values[:-1] if len(values) > 1 and values[-1] == largest else values


# ---------------------------------------------------------------- using fitted models

def model_frame(spark: SparkSession, ensemble: TreeEnsemble, features: Sequence[str]) -> DataFrame:
    """The model as a table of nodes, which name the features they split."""
    nodes = node_rows(0, ensemble).drop(columns="fit")
    nodes["feature"] = [features[f] if f >= 0 else None for f in nodes["feature"]]
    return spark.createDataFrame(nodes, "tree int, node int, feature string, threshold double, left int, right int, value double, gain double")


def from_model_frame(frame: DataFrame, features: Sequence[str]) -> TreeEnsemble:
    """The model whose nodes ``frame`` holds, for input columns in the order of ``features``."""
    nodes = frame.toPandas()  # trees x leaves
    number = {name: k for k, name in enumerate(features)}
    nodes["feature"] = [number[f] if isinstance(f, str) else -1 for f in nodes["feature"]]
    return from_node_rows(nodes)


def predict_frame(df: DataFrame, ensemble: TreeEnsemble, features: Sequence[str],
                  out: str = "predicted", n_trees: int | None = None) -> DataFrame:
    """Add ensemble predictions in Arrow batches; the trees are broadcast to executors once."""
    ship_package(df.sparkSession)
    feats = list(features)
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])
    shared = df.sparkSession.sparkContext.broadcast(ensemble)

    def batches(it):
        model = shared.value
        for pdf in it:
            pdf[out] = model.predict(pdf[feats].to_numpy(dtype=float), n_trees)
            yield pdf

    return df.mapInPandas(batches, schema)


def draw_trials(n_trials: int, seed: int = 42, base: BoostSettings = BoostSettings()) -> list[BoostSettings]:
    """Seeded random draws from the search space (integers inclusive, rate log-uniform)."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n_trials):
        out.append(replace(
            base,
            n_estimators=int(rng.integers(200, 1001)),
            learning_rate=float(math.exp(rng.uniform(math.log(0.01), math.log(0.1)))),
            num_leaves=int(rng.integers(20, 101)),
            min_child_samples=int(rng.integers(10, 101)),
            subsample=float(rng.uniform(0.6, 1.0)),
            colsample_bytree=float(rng.uniform(0.6, 1.0))))
    return out
