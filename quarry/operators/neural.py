"""Data-parallel training of a small ReLU network for regression.

Each epoch broadcasts the current weights, every partition returns the
gradient sum of squared error over its rows (``mapInPandas``), and the
driver adds those partial gradients (one small vector per partition) and
takes an Adam step. Rows stay on the executors; only weights and gradients
move. Scoring is an Arrow-batched pandas function.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def init_weights(sizes: list[int], seed: int) -> list[np.ndarray]:
    """He-initialized hidden layers; the output layer starts at zero so the
    first prediction is the (standardized) label mean."""
    rng = np.random.default_rng(seed)
    params = []
    pairs = list(zip(sizes[:-1], sizes[1:]))
    for i, (fan_in, fan_out) in enumerate(pairs):
        scale = np.sqrt(2.0 / fan_in) if i < len(pairs) - 1 else 0.0
        params.append(rng.normal(0.0, 1.0, (fan_in, fan_out)) * scale)
        params.append(np.zeros(fan_out))
    return params


def forward(params: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, list]:
    acts = [x]
    h = x
    layers = len(params) // 2
    for i in range(layers):
        z = h @ params[2 * i] + params[2 * i + 1]
        h = np.maximum(z, 0.0) if i < layers - 1 else z
        acts.append(h)
    return h[:, 0], acts


def gradients(params: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradient of the summed squared error over these rows."""
    pred, acts = forward(params, x)
    delta = (2.0 * (pred - y))[:, None]
    grads = [None] * len(params)
    layers = len(params) // 2
    for i in reversed(range(layers)):
        grads[2 * i] = acts[i].T @ delta
        grads[2 * i + 1] = delta.sum(0)
        if i > 0:
            delta = (delta @ params[2 * i].T) * (acts[i] > 0)
    return grads


def _flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def _unflat(vec: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, pos = [], 0
    for a in like:
        out.append(vec[pos:pos + a.size].reshape(a.shape))
        pos += a.size
    return out


def train_regressor(df: DataFrame, features: list[str], label: str, hidden=(64, 64),
                    epochs: int = 100, lr: float = 0.0003, seed: int = 42) -> list[np.ndarray]:
    """Full-batch Adam on mean squared error; returns the layer weights.

    The label is standardized for training and the scale is folded back into
    the output layer, so the returned network predicts in label units.
    """
    spark = df.sparkSession
    stats = df.agg(F.avg(label).alias("mu"), F.stddev_pop(label).alias("sd"),
                   F.count(F.lit(1)).alias("n")).collect()[0]
    mu, sd, n = float(stats["mu"]), float(stats["sd"] or 1.0) or 1.0, stats["n"]
    data = df.select(*[F.col(c).cast("double") for c in features],
                     ((F.col(label).cast("double") - mu) / sd).alias("__y")).persist()
    params = init_weights([len(features), *hidden, 1], seed)
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    b1, b2, eps = 0.9, 0.999, 1e-8
    for step in range(1, epochs + 1):
        shared = spark.sparkContext.broadcast(params)

        def partial(batches, shared=shared):
            local = shared.value
            total = None
            for pdf in batches:
                g = _flat(gradients(local, pdf[features].to_numpy(float),
                                    pdf["__y"].to_numpy(float)))
                total = g if total is None else total + g
            if total is not None:
                yield pd.DataFrame({"g": [total.tolist()]})

        parts = data.mapInPandas(partial, "g array<double>").collect()
        shared.unpersist()
        grad = _unflat(sum(np.array(r.g) for r in parts) / n, params)
        for i, g in enumerate(grad):
            m[i] = b1 * m[i] + (1 - b1) * g
            v[i] = b2 * v[i] + (1 - b2) * g * g
            m_hat = m[i] / (1 - b1 ** step)
            v_hat = v[i] / (1 - b2 ** step)
            params[i] = params[i] - lr * m_hat / (np.sqrt(v_hat) + eps)
    data.unpersist()
    params[-2] = params[-2] * sd
    params[-1] = params[-1] * sd + mu
    return params


def predict(df: DataFrame, params: list[np.ndarray], features: list[str],
            keep: list[str]) -> DataFrame:
    """Score rows with a trained network (weights broadcast once)."""
    shared = df.sparkSession.sparkContext.broadcast(params)

    def score(batches):
        for pdf in batches:
            pred, _ = forward(shared.value, pdf[features].to_numpy(float))
            out = pdf[keep].copy()
            out["prediction"] = pred
            yield out

    schema = df.select(*keep).schema.add("prediction", "double")
    return df.select(*keep, *features).mapInPandas(score, schema)
