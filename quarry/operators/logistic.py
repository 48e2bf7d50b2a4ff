"""Logistic regressions for all folds of a cross-validation at once.

The models of all folds differ only in the rows they leave out, so every pass over the rows serves
all of them: each task sums gradient and curvature for every model, Spark adds the sums, and one
Newton step per model follows on the driver, whose work depends only on the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpacked(rows: pd.DataFrame) -> np.ndarray:
    """The feature rows with a leading 1 for the intercept."""
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), -1)
    return np.hstack([np.ones((len(x), 1)), x])


def fold_sums(batches: Iterator[pd.DataFrame], weights: np.ndarray) -> Iterator[pd.DataFrame]:
    """Log loss, gradient and curvature of every model over the rows it learns from, in one array each."""
    repeats, k, width = weights.shape
    total = np.zeros((repeats, k, 1 + width + width * width))
    for batch in batches:
        for repeat, rows in batch.groupby("repeat"):
            x, y, own = _unpacked(rows), rows["label"].to_numpy(float), weights[repeat - 1]
            score = x @ own.T
            learns = rows["fold"].to_numpy()[:, None] != np.arange(k)
            chance = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
            loss = np.where(learns, np.logaddexp(0, score) - y[:, None] * score, 0).sum(axis=0)
            slope = (np.where(learns, y[:, None] - chance, 0).T @ x)
            bend = np.where(learns, chance * (1 - chance), 0)
            for fold in range(k):
                curve = x.T @ (x * bend[:, fold, None])
                total[repeat - 1, fold] += np.concatenate([[loss[fold]], slope[fold], curve.ravel()])
    yield pd.DataFrame({"model": range(repeats * k), "sums": list(total.reshape(repeats * k, -1))})


def fit_folds(rows: DataFrame, k: int, repeats: int, passes: int = 100, tolerance: float = 1e-6) -> np.ndarray:
    """Weights [repeat - 1, fold] (intercept first) of unpenalized models that each leave out one fold.

    ``rows`` has ``repeat`` from 1, ``fold`` from 0, ``label`` (0 or 1) and the vector ``features``. A
    model is done when a pass changes its log loss by less than ``tolerance`` of it.
    """
    data = rows.select("repeat", "fold", "label", vector_to_array("features").alias("x"))
    first = data.select(F.size("x")).first()
    width = 1 + (first[0] if first else 0)
    weights = np.zeros((repeats, k, width))
    before, last = weights.copy(), np.full((repeats, k), np.inf)
    add = lambda part: pd.DataFrame({"model": part["model"][:1], "sums": [np.sum(part["sums"].tolist(), axis=0)]})
    for _ in range(passes):
        now = weights.copy()
        sums = data.mapInPandas(lambda batches: fold_sums(batches, now), "model int, sums array<double>")
        found = sums.groupBy("model").applyInPandas(add, "model int, sums array<double>").collect()  # a row per model
        done = True
        for row in found:
            at, values = divmod(row["model"], k), np.array(row["sums"])
            loss = values[0]
            if abs(last[at] - loss) <= tolerance * abs(loss):
                continue
            done = False
            if loss > last[at]:  # the step went too far
                weights[at] = (weights[at] + before[at]) / 2
                continue
            before[at], last[at] = weights[at], loss
            slope, curve = values[1:1 + width], values[1 + width:].reshape(width, width)
            weights[at] = weights[at] + np.linalg.lstsq(curve, slope, rcond=1e-10)[0]
        if done:
            break
    return weights


def score_folds(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """Every row scored by the model that left it out: (repeat, fold, label, predicted)."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = weights[batch["repeat"].to_numpy() - 1, batch["fold"].to_numpy()]
            predicted = ((_unpacked(batch) * own).sum(axis=1) > 0).astype(np.int32)
            yield batch[["repeat", "fold"]].assign(label=batch["label"].astype(np.int32), predicted=predicted)

    data = rows.select("repeat", "fold", "label", vector_to_array("features").alias("x"))
    return data.mapInPandas(score, "repeat int, fold int, label int, predicted int")
