"""Linear models from sufficient statistics.

One Spark aggregate computes counts, means and centred cross-products of the
features and label (optionally per group, such as a cross-validation fold).
That summary is bounded by the number of features, so it is solved on the
driver with NumPy; the data itself never leaves the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def moments(df: DataFrame, features: list[str], label: str, group: str | None = None) -> dict:
    """Raw sums per group: n, sum of each column, and sum of every product.

    Returns {group_value: (n, sums[p+1], cross[p+1, p+1])} with the label last.
    Sums are taken around a shift (the overall means) to keep them well scaled.
    """
    cols = [*features, label]
    shift_row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).collect()[0]
    shift = np.array([shift_row[c] or 0.0 for c in cols], dtype=float)
    centred = [(F.col(c).cast("double") - float(s)).alias(c) for c, s in zip(cols, shift)]
    base = df.select(*([F.col(group)] if group else []), *centred)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(c).alias(f"_s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"_x{i}_{j}")
             for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    rows = (base.groupBy(group).agg(*aggs) if group else base.agg(*aggs)).collect()
    out = {}
    k = len(cols)
    for r in rows:
        sums = np.array([r[f"_s{i}"] for i in range(k)], dtype=float)
        cross = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cross[i, j] = cross[j, i] = r[f"_x{i}_{j}"]
        out[r[group] if group else None] = (float(r["_n"]), sums, cross, shift)
    return out


def combine(parts: list[tuple]) -> tuple:
    n = sum(p[0] for p in parts)
    sums = sum(p[1] for p in parts)
    cross = sum(p[2] for p in parts)
    return n, sums, cross, parts[0][3]


def centred_system(stat: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, float, float]:
    """(S_xx, S_xy, mean_x, mean_y, S_yy) about the group's own means."""
    n, sums, cross, shift = stat
    mean = sums / n
    scatter = cross - n * np.outer(mean, mean)
    return (scatter[:-1, :-1], scatter[:-1, -1], mean[:-1] + shift[:-1],
            mean[-1] + shift[-1], scatter[-1, -1])


def ridge_fit(stat: tuple, alpha: float) -> tuple[float, np.ndarray]:
    """Intercept and coefficients minimising SSE + alpha * ||beta||^2."""
    sxx, sxy, mx, my, _ = centred_system(stat)
    beta = np.linalg.solve(sxx + alpha * np.eye(len(sxy)), sxy)
    return my - mx @ beta, beta


def sse_on(stat: tuple, intercept: float, beta: np.ndarray) -> tuple[float, float]:
    """Sum of squared errors of a fitted model on a group, and that group's SST."""
    n, sums, cross, shift = stat
    # Work in shifted coordinates: y' = y - s_y, x' = x - s_x.
    b0 = intercept - shift[-1] + shift[:-1] @ beta
    w = np.concatenate([-beta, [1.0]])
    # residual r = y' - x' beta - b0 = w . z - b0 with z = (x', y')
    sse = w @ cross @ w - 2 * b0 * (w @ sums) + n * b0 * b0
    sst = cross[-1, -1] - sums[-1] ** 2 / n
    return float(sse), float(sst)
