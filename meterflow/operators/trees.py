"""Regression trees from histograms, grown best leaf first, and boosted ensembles of them.

A feature is cut at up to 254 of its training values, so a leaf's rows are summed up by
one count and one sum of residuals per feature and bin.  Of all leaves, the one whose best
split gains most is split next, until the tree has as many leaves as allowed.  Residuals are
rounded to a fixed unit before they are summed, which makes the sums exact: a tree does not
depend on the order of the rows, or on how they are spread over tasks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

import numpy as np

BINS = 255
#: Rows that are summed up at a time, which bounds the memory for it.
_ROWS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class BoostSettings:
    n_estimators: int = 500
    learning_rate: float = 0.05
    num_leaves: int = 31
    min_child_samples: int = 20
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    seed: int = 42

    def as_params(self) -> dict[str, str]:
        return {k: str(v) for k, v in asdict(self).items()}

    def features(self, n: int, round_: int) -> np.ndarray:
        """Which of ``n`` features the tree of a round may split."""
        kept = max(1, round(n * self.colsample_bytree))
        chosen = np.zeros(n, bool)
        chosen[np.random.default_rng([self.seed, round_]).permutation(n)[:kept]] = True
        return chosen

    def sampled(self, marks: np.ndarray, round_: int) -> np.ndarray:
        """Which rows the tree of a round learns from; ``marks`` are hashes of the rows."""
        if self.subsample >= 1:
            return np.ones(len(marks), bool)
        mixed = marks.astype(np.uint64) ^ np.uint64((self.seed * 1_000_003 + round_) * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return (mixed >> np.uint64(11)) < np.uint64(int(self.subsample * 2 ** 53))


@dataclass
class Tree:
    """Nodes as flat arrays: ``feature`` (-1: a leaf), ``threshold``, children, leaf value, split gain."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches; a feature ``<= threshold`` goes left."""
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(rows := rows[self.feature[node[rows]] >= 0]):
            at = node[rows]
            node[rows] = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return node


@dataclass
class TreeEnsemble:
    """``base`` plus the leaf values of all trees."""

    base: float
    trees: list[Tree]

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    def prefix(self, k: int) -> "TreeEnsemble":
        """The model as of boosting round ``k``."""
        return TreeEnsemble(self.base, self.trees[:k])

    @cached_property
    def joined(self) -> tuple[np.ndarray, ...]:
        """All trees' nodes in one table: feature, threshold, children, value; and each tree's root."""
        roots = np.cumsum([0, *(len(t.feature) for t in self.trees)])[:-1].astype(int)
        down = [np.concatenate([getattr(t, side) + r for t, r in zip(self.trees, roots)]) for side in ("left", "right")]
        own = [np.concatenate([getattr(t, name) for t in self.trees]) for name in ("feature", "threshold", "value")]
        return own[0], own[1], *down, own[2], roots

    def predict(self, x: np.ndarray, n_trees: int | None = None) -> np.ndarray:
        """Predictions of the first ``n_trees`` trees (default: all).  All trees step down together."""
        x = np.asarray(x, dtype=float)
        k = self.n_trees if n_trees is None else min(n_trees, self.n_trees)
        out = np.full(len(x), self.base)
        if not k:
            return out
        feature, threshold, left, right, value, roots = self.joined
        for at in range(0, len(x), 1000):  # bounds the memory of rows times trees
            part = x[at:at + 1000]
            rows, node = np.arange(len(part))[:, None], np.tile(roots[:k], (len(part), 1))
            while (inner := feature[node] >= 0).any():
                go_left = part[rows, np.where(inner, feature[node], 0)] <= threshold[node]
                node = np.where(inner, np.where(go_left, left[node], right[node]), node)
            out[at:at + 1000] += value[node].sum(axis=1)
        return out

    def gains(self, n_features: int) -> np.ndarray:
        """Total split gain per feature."""
        out = np.zeros(n_features)
        for t in self.trees:
            np.add.at(out, t.feature[t.feature >= 0], t.gain[t.feature >= 0])
        return out


# ---------------------------------------------------------------- growing one tree

@dataclass
class Split:
    """The best split of a node: none if ``gain`` is 0."""

    gain: float
    feature: int
    bin: int
    total: int  # residuals of the node's rows, in units
    size: int


def best_splits(sums: np.ndarray, counts: np.ndarray, settings: BoostSettings, chosen: np.ndarray) -> list[Split]:
    """The best split of each node from its histograms of shape (features, bins), ties to the first."""
    total, size = sums[:, 0].sum(axis=1), counts[:, 0].sum(axis=1)
    left, n_left = np.cumsum(sums, axis=2)[:, :, :-1], np.cumsum(counts, axis=2)[:, :, :-1]
    n_right = size[:, None, None] - n_left
    good = (n_left >= settings.min_child_samples) & (n_right >= settings.min_child_samples) & chosen[None, :, None] & (n_left > 0) & (n_right > 0)
    right = (total[:, None, None] - left).astype(float)
    left = left.astype(float)
    gain = left * left / np.maximum(n_left, 1) + right * right / np.maximum(n_right, 1)
    gain = np.where(good, gain, -1.0).reshape(len(sums), -1)
    best = gain.argmax(axis=1)
    out = []
    for k, at in enumerate(best.tolist()):
        n, s = int(size[k]), int(total[k])
        own = gain[k, at] - (float(s) * float(s) / n if n else 0.0) if gain[k, at] >= 0 else 0.0
        out.append(Split(max(0.0, float(own)), at // (sums.shape[2] - 1), at % (sums.shape[2] - 1), s, n))
    return out


@dataclass
class Growth:
    """A tree in the making.  Node n has the children 2n and 2n + 1; the root is 1."""

    settings: BoostSettings
    edges: list[np.ndarray]
    known: dict[int, Split] = field(default_factory=dict)
    split: set[int] = field(default_factory=set)
    queue: list[tuple[float, int]] = field(default_factory=list)

    def learn(self, node: int, best: Split) -> None:
        self.known[node] = best

    def open(self, node: int) -> None:
        """Let ``node`` compete for the next split."""
        heapq.heappush(self.queue, (-self.known[node].gain, node))

    def next(self) -> int | None:
        """The leaf to split next; none if the tree is complete."""
        if len(self.split) + 1 >= self.settings.num_leaves or not self.queue or self.queue[0][0] >= 0:
            return None
        return heapq.heappop(self.queue)[1]

    def tree(self, unit: float) -> Tree:
        """The tree as it stands; leaf values are already scaled by the learning rate."""
        order, number = [1], {1: 0}
        for node in order:
            for child in (2 * node, 2 * node + 1) if node in self.split else ():
                number[child] = len(order)
                order.append(child)
        inner = [n in self.split for n in order]
        best = [self.known[n] for n in order]
        pick = lambda values, other, kind: np.array([v if i else other for v, i in zip(values, inner)], kind)
        return Tree(pick([b.feature for b in best], -1, np.int64),
                    np.array([self.edges[b.feature][b.bin] if i else 0.0 for b, i in zip(best, inner)]),
                    np.array([number.get(2 * n, -1) for n in order]), np.array([number.get(2 * n + 1, -1) for n in order]),
                    np.array([0.0 if i or not b.size else self.settings.learning_rate * unit * b.total / b.size for b, i in zip(best, inner)]),
                    pick([b.gain * unit * unit for b in best], 0.0, float))


def cut_values(column: np.ndarray) -> np.ndarray:
    """Values at which a feature may be split: all but the largest, or as many as there are bins."""
    ordered = np.sort(column)
    places = np.ceil(np.arange(1, BINS) * len(ordered) / BINS).astype(int) - 1
    found = np.unique(ordered[np.maximum(places, 0)]) if len(ordered) else np.zeros(1)
    return found[:-1] if len(found) > 1 and found[-1] == ordered[-1] else found


def to_bins(x: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, k], side="left") for k, e in enumerate(edges)], axis=1)


def unit_of(largest: float) -> float:
    """The unit in which residuals are summed, for targets of up to ``largest``."""
    return 2.0 ** (math.frexp(largest or 1.0)[1] - 28)


# ---------------------------------------------------------------- boosting in one task

@dataclass
class Boosted:
    """A fitted ensemble with its errors on the held-out rows after each round."""

    ensemble: TreeEnsemble
    n_train: int
    n_valid: int
    squared: list[float]
    absolute: list[float]

    @property
    def best_round(self) -> int:
        """The round of least squared error; the last one without held-out rows."""
        return int(np.argmin(self.squared)) + 1 if self.n_valid else self.ensemble.n_trees

    @property
    def best_rmse(self) -> float:
        return math.sqrt(self.squared[self.best_round - 1])

    @property
    def best_mae(self) -> float:
        return self.absolute[self.best_round - 1]


def stops(errors: Sequence[float], patience: int | None) -> bool:
    """Whether the least error was ``patience`` rounds ago."""
    return patience is not None and len(errors) - 1 - int(np.argmin(errors)) >= patience


def boost(x: np.ndarray, y: np.ndarray, held: np.ndarray, marks: np.ndarray, settings: BoostSettings,
          patience: int | None = None, edges: Sequence[np.ndarray] | None = None) -> Boosted:
    """Fit ``settings.n_estimators`` trees to the rows that are not ``held``.

    With ``patience``, training stops that many rounds after the least squared error on the held rows.
    """
    order = np.lexsort([y, *x.T, held])  # errors are summed in one order
    edges = edges or [cut_values(column[~held]) for column in x.T]
    y, held, marks, n_features = y[order], held[order], marks[order], x.shape[1]
    bins = np.empty(x.shape, np.uint8)  # all that is kept of the features
    for k, column in enumerate(x.T):
        bins[:, k] = np.searchsorted(edges[k], column[order], side="left")
    del x, order
    unit = unit_of(np.abs(y[~held]).max(initial=0))
    learned = int(np.count_nonzero(~held))
    base = float(np.rint(y[~held] / unit).sum() * unit / max(1, learned))
    score, out = np.full(len(y), base), Boosted(TreeEnsemble(base, []), learned, len(y) - learned, [], [])
    for round_ in range(settings.n_estimators):
        units = np.rint((y - score) / unit)
        taken = settings.sampled(marks, round_) & ~held
        tree, leaves = grow(bins, np.where(taken, units, 0), taken, Growth(settings, list(edges)), unit,
                            settings.features(n_features, round_))
        for rows, value in leaves:
            score[rows] += value
        out.ensemble.trees.append(tree)
        if out.n_valid:
            off = y[held] - score[held]
            out.squared.append(float(np.mean(off * off)))
            out.absolute.append(float(np.mean(np.abs(off))))
            if stops(out.squared, patience):
                break
    return out


def grow(bins: np.ndarray, units: np.ndarray, taken: np.ndarray, growth: Growth, unit: float,
         chosen: np.ndarray) -> tuple[Tree, list[tuple[np.ndarray, float]]]:
    """One tree over rows held in memory, and the rows and value of each of its leaves."""
    n_features, every = bins.shape[1], bool(taken.all())
    first, shape = np.arange(n_features) * (BINS + 1), n_features * (BINS + 1)

    def histogram(rows: np.ndarray) -> np.ndarray:
        rows = rows if every else rows[taken[rows]]
        out = np.zeros((2, shape), np.int64)
        for start in range(0, len(rows), _ROWS_AT_ONCE):
            some = rows[start:start + _ROWS_AT_ONCE]
            at = (bins[some] + first).ravel()
            out[0] += np.bincount(at, np.repeat(units[some], n_features), shape).astype(np.int64)
            out[1] += np.bincount(at, minlength=shape)
        return out.reshape(2, n_features, BINS + 1)

    def learn(nodes: list[int]) -> None:
        both = np.stack([sums[n] for n in nodes])
        for node, best in zip(nodes, best_splits(both[:, 0], both[:, 1], growth.settings, chosen)):
            growth.learn(node, best)
            growth.open(node)

    rows = {1: np.arange(len(bins))}
    sums = {1: histogram(rows[1])}
    learn([1])
    while (node := growth.next()) is not None:
        best, own = growth.known[node], rows.pop(node)
        left = bins[own, best.feature] <= best.bin
        children = [2 * node, 2 * node + 1]
        rows[children[0]], rows[children[1]] = own[left], own[~left]
        small, large = sorted(children, key=lambda n: len(rows[n]))
        sums[small] = histogram(rows[small])
        sums[large] = sums.pop(node) - sums[small]
        growth.split.add(node)
        learn(children)
    rate = growth.settings.learning_rate * unit
    return growth.tree(unit), [(own, rate * growth.known[n].total / growth.known[n].size if growth.known[n].size else 0.0)
                               for n, own in rows.items()]
