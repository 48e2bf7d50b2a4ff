"""Random forests for two classes, any number of them grown together.

Rows are packed once into blocks of binned features. Every pass over the blocks serves one level of
all trees: each task counts the classes by bin for the features that a node may split on, Spark
brings the counts of a tree together, and its best splits are chosen there. The number of passes
follows from the depth alone, and only the chosen splits reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil, exp, factorial, sqrt

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32
#: Rows of one partition of blocks at most.
PART_ROWS = 500_000
#: Packed blocks of a batch that are counted together.
JOINED = 4
#: Trees whose splits are chosen together, which saves the cost of many small groups.
BUNCH = 10
#: How often a row is drawn with replacement, by 16 random bits (a Poisson distribution of mean 1).
DRAWS = np.searchsorted(np.cumsum([exp(-1) / factorial(i) for i in range(9)]),
                        (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
#: A cut that sends every row to the left.
NO_CUT = 255


@dataclass
class Forests:
    """Trees by level: the feature and cut of every node, and at the end the chance of class 1 in every leaf.

    ``columns`` has the features that each forest may use, ``left_out`` the fold that it doesn't learn
    from (-1: none). Tree t belongs to forest ``t // trees``. ``gains`` sums the impurity decrease per
    forest and feature, every tree weighing alike.
    """

    edges: list[np.ndarray]
    columns: list[np.ndarray]
    left_out: list[int]
    trees: int
    seed: int
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    leaves: np.ndarray | None = None
    gains: np.ndarray | None = None

    def choices(self, tree: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Features that each node of the next level may split on, where their bins start, and the number of bins."""
        own = self.columns[tree // self.trees]
        random = np.random.default_rng([self.seed, tree, len(self.features)])
        order = random.random((1 << len(self.features), len(own))).argsort(axis=1)
        chosen = own[order[:, :ceil(sqrt(len(own)))]]
        sizes = np.array([len(e) + 1 for e in self.edges])[chosen]
        ends = np.cumsum(sizes).reshape(sizes.shape)
        return chosen, ends - sizes, int(ends[-1, -1])

    def descend(self, tree: int, codes: np.ndarray, base: np.ndarray) -> np.ndarray:
        """The node of the last level that each row reaches; ``base`` is where its codes start."""
        node = np.zeros(len(base), np.int64)
        for feature, cut in zip(self.features, self.cuts):
            right = codes.take(base + feature[tree].take(node)) > cut[tree].take(node)
            node = 2 * node + right
        return node

    def chance(self, forest: int, codes: np.ndarray, base: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row, averaged over the trees of a forest."""
        own = range(forest * self.trees, (forest + 1) * self.trees)
        return sum(self.leaves[t].take(self.descend(t, codes, base)) for t in own) / self.trees


def evenly(x: np.ndarray, count: int) -> np.ndarray:
    """``count`` values of every column at even shares of its sorted rows, from the least to the greatest."""
    return np.sort(x, axis=0)[np.linspace(0, len(x) - 1, count).round().astype(int)]


def bin_edges(rows: DataFrame) -> list[np.ndarray]:
    """Upper ends of the bins of each feature of ``x``, at about even shares of all rows."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, count = [], 0
        for batch in batches:
            if len(batch):
                parts.append(evenly(np.stack(batch["x"]), 4 * BINS + 1))
                count += len(batch)
        if parts:
            yield pd.DataFrame({"rows": [count], "points": [evenly(np.concatenate(parts), 8 * BINS + 1).tobytes()]})

    found = rows.select("x").mapInPandas(summarize, "rows long, points binary").collect()  # a row per task
    if not found:
        raise ValueError("a forest needs rows to learn from")
    points = np.concatenate([np.frombuffer(r["points"]).reshape(8 * BINS + 1, -1) for r in found])
    weight = np.repeat([float(r["rows"]) for r in found], 8 * BINS + 1)
    edges = []
    for x in points.T:
        order = x.argsort(kind="stable")
        share = np.cumsum(weight[order]) / weight.sum()
        edges.append(np.unique(x[order][np.searchsorted(share, np.arange(BINS) / BINS)]))
    return edges


def binned(x: np.ndarray, edges: list[np.ndarray], label) -> np.ndarray:
    """Twice the bin of every value plus the row's label, so that one number counts both."""
    codes = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], axis=1)
    return (2 * codes + np.reshape(label, (-1, 1))).astype(np.uint8)


def pack(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Blocks of rows (id, fold, label, x) as packed arrays."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes = binned(np.stack(batch["x"]), edges, batch["label"].to_numpy())
                yield pd.DataFrame({"key": [batch["key"].to_numpy(np.int64).tobytes()],
                                    "fold": [batch["fold"].to_numpy(np.int16).tobytes()], "codes": [codes.tobytes()]})

    parts = max(rows.sparkSession.sparkContext.defaultParallelism, ceil(rows.count() / PART_ROWS))
    keyed = rows.select(F.xxhash64("id").alias("key"), "fold", F.col("label").cast("int").alias("label"), "x")
    return keyed.repartition(parts, "key").mapInPandas(blocks, "key binary, fold binary, codes binary")


def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, folds and codes of a few blocks at a time."""
    for batch in batches:
        for start in range(0, len(batch), JOINED):
            part = batch.iloc[start:start + JOINED]
            yield tuple(np.frombuffer(b"".join(part[name]), kind)
                        for name, kind in (("key", np.uint64), ("fold", np.int16), ("codes", np.uint8)))


def count_classes(batches: Iterator[pd.DataFrame], grown: Forests) -> Iterator[pd.DataFrame]:
    """Rows of each class by tree, node, feature and bin, for the next level of all trees."""
    count = len(grown.columns) * grown.trees
    salts = np.random.default_rng(grown.seed).integers(1 << 62, size=count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    plans = [grown.choices(t) for t in range(count)]
    plans = [(np.ascontiguousarray(chosen.T), np.ascontiguousarray(2 * starts.T), 2 * size) for chosen, starts, size in plans]
    totals = [np.zeros(size, np.int32) for _, _, size in plans]
    for keys, folds, codes in unpack(batches):
        width = len(grown.edges)
        learns = {fold: folds != fold for fold in set(grown.left_out)}
        for t, (chosen, starts, size) in enumerate(plans):
            drawn = DRAWS.take((keys * salts[t] >> np.uint64(48)).view(np.int64))
            rows = np.flatnonzero((drawn > 0) & learns[grown.left_out[t // grown.trees]])
            base, drawn = rows * width, drawn[rows].astype(float)
            node = grown.descend(t, codes, base)
            for feature, start in zip(chosen, starts):
                place = start.take(node) + codes.take(base + feature.take(node))
                totals[t] += np.bincount(place, drawn, size).astype(np.int32)
    yield pd.DataFrame({"tree": range(count), "counts": [x.tobytes() for x in totals]})


def best_splits(tree: int, counts: np.ndarray, grown: Forests, weights: tuple[float, float]) -> tuple[np.ndarray, ...]:
    """Feature, cut, gain and both sides' chance of class 1 for every node of the next level.

    The gain is the decrease of the Gini impurity times the rows. A node without a useful split sends
    all its rows to the left, where the next level tries other features.
    """
    chosen, starts, size = grown.choices(tree)
    sizes = np.array([len(e) + 1 for e in grown.edges])[chosen]
    places = np.minimum(starts[..., None] + np.arange(BINS + 1), size - 1)
    inside = np.arange(BINS + 1) < sizes[..., None]
    left = (counts.reshape(-1, 2)[places] * inside[..., None] * np.array(weights)).cumsum(axis=2)
    whole = left[:, :, -1:]
    purity = lambda n: (n ** 2).sum(axis=-1) / np.maximum(n.sum(axis=-1), 1e-12)
    gain = (purity(left) + purity(whole - left) - purity(whole)).reshape(len(chosen), -1)
    at, node = gain.argmax(axis=1), np.arange(len(chosen))
    gain, (which, cut) = gain[node, at], np.divmod(at, BINS + 1)
    useful = gain > 1e-9 * np.maximum(whole[:, 0, 0].sum(axis=-1), 1)
    below = np.where(useful[:, None], left[node, which, cut], whole[:, 0, 0])
    sides = np.stack([below, whole[:, 0, 0] - below], axis=1)
    chance = sides[..., 1] / np.maximum(sides.sum(axis=-1), 1e-12)
    return (chosen[node, which], np.where(useful, 2 * cut + 1, NO_CUT).astype(np.uint8), np.where(useful, gain, 0.0),
            chance.ravel())


def grow_forests(blocks: DataFrame, grown: Forests, depth: int, weights: tuple[float, float] = (1.0, 1.0)) -> Forests:
    """Grow all trees to ``depth`` levels of splits; ``weights`` are those of classes 0 and 1."""
    count = len(grown.columns) * grown.trees
    importance = np.zeros((count, len(grown.edges)))
    for level in range(depth):

        def choose(parts: pd.DataFrame) -> pd.DataFrame:
            found = []
            for tree, counts in parts.groupby("tree")["counts"]:
                whole = sum(np.frombuffer(x, np.int32).astype(np.int64) for x in counts)
                found.append((tree, *(x.tobytes() for x in best_splits(int(tree), whole, grown, weights))))
            return pd.DataFrame(found)

        sums = blocks.mapInPandas(lambda batches: count_classes(batches, grown), "tree int, counts binary")
        found = sums.groupBy(F.floor(F.col("tree") / BUNCH)).applyInPandas(
            choose, "tree int, feature binary, cut binary, gain binary, chance binary").collect()  # a row per tree
        features, cuts = np.zeros((count, 1 << level), np.int64), np.full((count, 1 << level), NO_CUT, np.uint8)
        leaves = np.zeros((count, 2 << level))
        for row in found:
            t = row["tree"]
            features[t], cuts[t] = np.frombuffer(row["feature"], np.int64), np.frombuffer(row["cut"], np.uint8)
            leaves[t] = np.frombuffer(row["chance"])
            np.add.at(importance[t], features[t], np.frombuffer(row["gain"]))
        grown.features.append(features)
        grown.cuts.append(cuts)
        grown.leaves = leaves
    shares = importance / np.maximum(importance.sum(axis=1, keepdims=True), 1e-300)
    grown.gains = shares.reshape(len(grown.columns), grown.trees, -1).sum(axis=1)
    return grown


def held_out_accuracy(blocks: DataFrame, grown: Forests) -> list[float]:
    """Share of the rows of the fold that each forest left out which it predicts rightly; 0 without such rows."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        right, rows = np.zeros(len(grown.columns), np.int64), np.zeros(len(grown.columns), np.int64)
        for _, folds, codes in unpack(batches):
            for i, fold in enumerate(grown.left_out):
                base = np.flatnonzero(folds == fold) * len(grown.edges)
                rows[i] += len(base)
                right[i] += ((grown.chance(i, codes, base) > 0.5) == codes.take(base) % 2).sum()
        yield pd.DataFrame({"forest": range(len(rows)), "right": right, "rows": rows})

    sums = blocks.mapInPandas(score, "forest int, right long, rows long").groupBy("forest").agg(
        (F.sum("right") / F.greatest(F.sum("rows"), F.lit(1))).alias("share"))
    found = {r["forest"]: r["share"] for r in sums.collect()}
    return [found.get(i, 0.0) for i in range(len(grown.columns))]


def forest_chance(vector: str, grown: Forests) -> Column:
    """The chance of class 1 by the first forest, for the features in a vector column."""

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series([], dtype=float)
        codes = binned(np.stack(x), grown.edges, 0).ravel()
        return pd.Series(grown.chance(0, codes, np.arange(len(x)) * len(grown.edges)))

    return score(vector_to_array(vector))
