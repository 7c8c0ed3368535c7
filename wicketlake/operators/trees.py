"""Gradient-boosted trees for two classes, fitted inside one Spark stage.

Boosting needs the sums of all rows for every level of every tree.  Started as
Spark jobs, hundreds of trees would spend their time on scheduling, so the tasks
of a single barrier stage keep their rows in memory and send each other their
histograms instead.  Each task then picks the same splits.  There is no limit on the
number of rows, but an exchange between tasks takes Spark about a second, so a stage
has few and large tasks, and mostly one.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that one task holds (about a gigabyte) while the cluster has room for more tasks.
ROWS_PER_TASK = 5_000_000
#: Values between which each feature may be cut, and values that a task sends to find them.
BINS = 64
POINTS = 1024

_TREE = "feature array<int>, threshold array<double>, leaf array<double>, gain array<double>"


@dataclass
class BoostedTrees:
    """``feature``, ``threshold`` and ``gain`` by tree and inner node, ``leaf`` by tree and leaf.

    The children of inner node n are 2n + 1 and, for values above the threshold, 2n + 2.
    The first tree is a constant: the same share of class 1 for every row.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    gain: np.ndarray

    @property
    def depth(self) -> int:
        return int(self.leaf.shape[1]).bit_length() - 1

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of ``x``."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total

    def importance(self, width: int) -> np.ndarray:
        """Share of each feature in the loss that all splits saved; equal shares if there is no split."""
        saved = np.bincount(self.feature.ravel(), self.gain.ravel(), width)
        return saved / saved.sum() if saved.sum() > 0 else np.full(width, 1 / width)

    def probability(self, features: Column) -> Column:
        """Probability of class 1 for a column of feature arrays."""
        return probability_by({0: self}, F.lit(0), features)

    def contributions(self, x: np.ndarray, neutral: np.ndarray) -> np.ndarray:
        """How much each feature moves the probability of class 1 of each row of ``x`` away from ``neutral``'s.

        These are Shapley values: the change when a feature switches from its neutral value
        to its own, averaged over all orders of switching.  A leaf is reached by all choices
        of switched features that agree with its path, so each leaf is added once to a table
        of features that must be switched, must not be, or do not matter; the table then
        unfolds into the probability of every choice.
        """
        width, inner, leaves = x.shape[1], self.feature.shape[1], self.leaf.shape[1]
        path = [np.arange(inner, inner + leaves)]
        for _ in range(self.depth):
            path.append((path[-1] - 1) // 2)
        upper = [below % 2 == 0 for below in path[:-1]]
        trees, ends = np.arange(len(self.leaf))[:, None], np.arange(leaves)

        def agrees(row: np.ndarray) -> np.ndarray:
            """Whether each feature's value lets ``row`` pass to each leaf."""
            above, fits = row[self.feature] > self.threshold, np.ones((len(self.leaf), leaves, width), bool)
            for node, up in zip(path[1:], upper):
                fits[trees, ends, self.feature[:, node]] &= above[:, node] == up
            return fits

        unswitched, place = agrees(neutral), 3 ** np.arange(width)[::-1]
        switched = np.indices((2,) * (width - 1)).sum(0)
        weight = np.array([factorial(n) * factorial(width - n - 1) / factorial(width) for n in range(width)])[switched]
        out = np.zeros(x.shape)
        for n, row in enumerate(x):
            own = agrees(row)
            reached = (own | unswitched).all(2)
            kind = np.where(own & unswitched, 0, np.where(own, 1, 2)) @ place
            table = np.bincount(kind[reached], self.leaf[reached], 3 ** width).reshape((3,) * width)
            for axis in range(width):
                free, must, never = np.moveaxis(table, axis, 0)
                table = np.stack([free + never, free + must], axis)
            chance = 1 / (1 + np.exp(-table))
            for f in range(width):
                without, with_it = np.moveaxis(chance, f, 0)
                out[n, f] = ((with_it - without) * weight).sum()
        return out

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per tree, which :meth:`read` turns into a model again."""
        rows = [(n, *(part[n].tolist() for part in (self.feature, self.threshold, self.leaf, self.gain))) for n in range(len(self.leaf))]
        return spark.createDataFrame(rows, f"tree int, {_TREE}")

    @classmethod
    def read(cls, frame: DataFrame) -> "BoostedTrees":
        rows = frame.orderBy("tree").collect()
        return cls(*(np.array([r[part] for r in rows]) for part in ("feature", "threshold", "leaf", "gain")))


def probability_by(models: dict[int, BoostedTrees], key: Column, features: Column) -> Column:
    """Probability of class 1 by the model that ``models`` has for each row's ``key``."""
    @F.arrow_udf(T.DoubleType())
    def score(keys: pa.Array, x: pa.Array) -> pa.Array:
        found, keys = np.zeros(len(x)), keys.to_numpy(zero_copy_only=False)
        values = x.flatten().to_numpy(zero_copy_only=False)
        for k in np.unique(keys):
            found[keys == k] = 1 / (1 + np.exp(-models[k].margin(values.reshape(len(x), -1)[keys == k])))
        return pa.array(found)

    return score(key, features)


def _sent_by_all(own: np.ndarray) -> np.ndarray:
    """``own`` of every task of the stage, in the order of the tasks."""
    context = BarrierTaskContext.get()
    if len(context.getTaskInfos()) == 1:
        return own[None]
    sent = context.allGather(b64encode(own.astype(np.float64).tobytes()).decode())
    return np.stack([np.frombuffer(b64decode(m)).reshape(own.shape) for m in sent])


def _cuts(x: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Up to ``BINS`` - 1 values of each feature that split all rows evenly.  ``rows`` has each task's number of rows."""
    own = np.quantile(x, np.linspace(0, 1, POINTS), axis=0, method="nearest") if len(x) else np.zeros((POINTS, x.shape[1]))
    points = _sent_by_all(own)
    weight = np.repeat(rows / POINTS, POINTS)
    cuts = []
    for f in range(x.shape[1]):
        order = np.argsort(points[:, :, f], axis=None, kind="stable")
        reached = np.cumsum(weight[order])
        at = np.searchsorted(reached, np.linspace(0, 1, BINS + 1)[1:-1] * reached[-1])
        cuts.append(np.unique(points[:, :, f].ravel()[order[np.minimum(at, len(order) - 1)]]))
    return cuts


def _boosted(x: np.ndarray, y: np.ndarray, trees: int, rate: float, depth: int, seed: int, least: int, ridge: float) -> Iterator[tuple]:
    """The trees (feature, threshold, leaf, gain) of all tasks' rows; every task yields the same."""
    n, width = x.shape
    counts = _sent_by_all(np.array([n, y.sum()]))
    cuts = _cuts(x, counts[:, 0])
    rows, ones = counts.sum(0)
    binned = np.stack([np.searchsorted(c, x[:, f]).astype(np.uint8) for f, c in enumerate(cuts)])
    limits = np.stack([np.append(c, np.full(BINS - len(c), np.inf)) for c in cuts])
    inner, leaves, random = 2 ** depth - 1, 2 ** depth, np.random.default_rng(seed)
    start = np.log((ones + 0.5) / (rows - ones + 0.5))
    yield np.zeros(inner, int), np.full(inner, np.inf), np.full(leaves, start), np.zeros(inner)
    margin, each = np.full(n, start), np.arange(n)
    for _ in range(trees if 0 < ones < rows else 0):
        chance = 1 / (1 + np.exp(-margin))
        values = (None, y - chance, chance * (1 - chance))  # count, slope and curve of the loss
        feature, cut, gain = np.zeros(inner, int), np.full(inner, BINS), np.zeros(inner)
        node, order = np.zeros(n, np.int64), random.permutation(width)  # of equal splits, not always the first feature's
        for level in range(depth):
            first, nodes = 2 ** level - 1, np.arange(2 ** level)
            own = np.zeros((3, len(nodes), width, BINS))
            for place, f in enumerate(order):
                cell = (node - first) * BINS + binned[f]
                for total, value in zip(own, values):
                    total[:, place] = np.bincount(cell, value, len(nodes) * BINS).reshape(-1, BINS)
            below = _sent_by_all(own).sum(0).cumsum(3)
            whole = below[:, :, :, -1:]
            rest = whole - below
            saved = [slope ** 2 / (curve + ridge) for _, slope, curve in (below, rest, whole)]
            saved = np.where((below[0] >= least) & (rest[0] >= least), saved[0] + saved[1] - saved[2], 0).reshape(len(nodes), -1)
            best = np.where(saved.max(1) > 1e-9, saved.argmax(1), BINS - 1)  # without a split all rows go the lower way
            at = first + nodes
            gain[at], feature[at], cut[at] = saved[nodes, best], order[best // BINS], best % BINS
            node = 2 * node + 1 + (binned[feature[node], each] > cut[node])
        parts = below[1:, nodes, best // BINS, best % BINS]
        slope, curve = np.stack([parts, whole[1:, :, 0, 0] - parts], 2).reshape(2, -1)
        leaf = rate * slope / (curve + ridge)
        margin += leaf[node - inner]
        yield feature, np.where(cut < BINS - 1, limits[feature, np.minimum(cut, BINS - 1)], np.inf), leaf, gain


def fit_trees(rows: DataFrame, trees: int = 300, rate: float = 0.05, depth: int = 5, seed: int = 42, least: int = 10, ridge: float = 1.0) -> BoostedTrees:
    """Fit on ``rows`` (features array<double>, target 0 or 1).

    ``least`` is the smallest number of rows on either side of a split, ``ridge`` draws small
    leaves towards zero.  The stage needs all its tasks to run at once.
    """
    width = rows.select(F.max(F.size("features"))).first()[0] or 1

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width), b.column(1).to_numpy(zero_copy_only=False)) for b in batches if b.num_rows]
        x = np.concatenate([np.zeros((0, width)), *(p[0] for p in parts)])
        y = np.concatenate([np.zeros(0), *(p[1] for p in parts)])
        found = list(_boosted(x, y, trees, rate, depth, seed, least, ridge))
        if BarrierTaskContext.get().partitionId() == 0:
            yield pa.RecordBatch.from_pylist([{"tree": n, "feature": f.tolist(), "threshold": t.tolist(), "leaf": v.tolist(), "gain": g.tolist()}
                                              for n, (f, t, v, g) in enumerate(found)],
                                             pa.schema([("tree", pa.int32()), ("feature", pa.list_(pa.int32())), *((c, pa.list_(pa.float64())) for c in ("threshold", "leaf", "gain"))]))

    tasks = min(1 + rows.count() // ROWS_PER_TASK, rows.sparkSession.sparkContext.defaultParallelism)
    data = rows.select("features", F.col("target").cast("double")).repartition(tasks)
    return BoostedTrees.read(data.mapInArrow(stage, f"tree int, {_TREE}", barrier=True))
