"""Deterministic splits, folds and oversampling.

Randomness comes from a hash of the seed and the row id, so a rerun, a
different partitioning or a lost executor never changes which rows go where.
Class-balanced cuts use exact per-class order statistics of that hash from
:mod:`quarry.operators.ranking`, never a window over a whole class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import attach_row
from quarry.operators.ranking import exact_quantiles, ranked_rows, ranked_values

HASH_SCALE = float(16 ** 13)


def row_hash(seed, *parts) -> Column:
    """A uniform number in [0, 1) from md5 of 'seed:part:...' (52 bits, exact in double)."""
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double") / HASH_SCALE


def split_by_hash(df: DataFrame, id_col: str, seed: int, fractions: list[float],
                  names: list[str]) -> DataFrame:
    """Assign each row a split name by cumulative thresholds on its hash."""
    u = row_hash(seed, F.col(id_col))
    edges, total = [], 0.0
    for frac in fractions[:-1]:
        total += frac
        edges.append(total)
    expr = None
    for edge, name in zip(edges, names):
        expr = F.when(u < edge, name) if expr is None else expr.when(u < edge, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn("split", expr)


def split_stratified(df: DataFrame, id_col: str, label: str, train_fraction: float,
                     seed: int = 42) -> DataFrame:
    """``split`` = 'train' for the lowest ``train_fraction`` hashes of each class.

    The cut is the exact per-class quantile of the hash, so each class gets
    its share to within one row. Rows with a NULL label are left out.
    """
    hashed = (df.where(F.col(label).isNotNull())
              .withColumn("_u", row_hash(seed, F.col(id_col)))
              .withColumn("_cls", F.col(label).cast("string")))
    ranked = ranked_values(hashed, "_cls", "_u")
    counts = ranked.groupBy("_cls").agg(F.sum("count").alias("_n"))
    cut_rank = counts.select("_cls", (F.round(F.col("_n") * train_fraction) - 1)
                             .cast("long").alias("_cut_rank"))
    cut = (ranked.join(F.broadcast(cut_rank), "_cls")
           .where((F.col("_cut_rank") >= F.col("rank")) & (F.col("_cut_rank") < F.col("rank") + F.col("count")))
           .select("_cls", F.col("_u").alias("_cut")))
    marked = hashed.join(F.broadcast(cut), "_cls", "left")
    split = F.when(F.col("_cut").isNotNull() & (F.col("_u") <= F.col("_cut")), "train") \
        .otherwise("test")
    return marked.withColumn("split", split).drop("_u", "_cls", "_cut")


def assign_folds(df: DataFrame, id_col: str, label: str, k: int, repeats: int = 1,
                 seed: int = 42) -> DataFrame:
    """Rows ``(id, repeat, fold)``: within each repeat and class, rows are ordered
    by hash and dealt to folds in turn, so fold sizes differ by at most one."""
    reps = F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    base = df.select(F.col(id_col).cast("string").alias("id"),
                     F.col(label).cast("string").alias("_cls")).withColumn("repeat", reps)
    keyed = base.withColumn("_key", F.concat_ws("|", F.col("repeat").cast("string"),
                                                F.coalesce("_cls", F.lit("\u0000"))))
    keyed = keyed.withColumn("_u", row_hash(seed, F.col("repeat"), F.col("id")))
    with_rank = ranked_rows(keyed, "_key", ["_u", "id"])
    return with_rank.select("id", F.col("repeat").cast("int"),
                            F.pmod(F.col("rank"), F.lit(k)).cast("int").alias("fold"))


def oversample_minority(df: DataFrame, id_col: str, label: str, minority, seed: int = 42
                        ) -> DataFrame:
    """All rows plus repeated minority rows until the classes are equal in size.

    With m minority rows and N wanted (the majority count), every minority row
    appears floor(N/m) times and the (N mod m) rows with the lowest hash once
    more. Adds ``copy`` (0 = the original row).
    """
    is_min = F.col(label) == F.lit(minority)
    counts = df.agg(F.count_if(is_min).alias("_m"), F.count_if(~is_min).alias("_big"))
    minority_rows = df.where(is_min).withColumn("_u", row_hash(seed, F.col(id_col)))
    ranked = ranked_rows(minority_rows.withColumn("_g", F.lit("m")), "_g", ["_u", id_col]).drop("_g")
    plan = attach_row(ranked, counts)
    times = (F.floor(F.col("_big") / F.col("_m"))
             + F.when(F.col("rank") < F.pmod(F.col("_big"), F.col("_m")), 1).otherwise(0))
    copies = (plan.withColumn("_times", times)
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
              .drop("_u", "rank", "_m", "_big", "_times"))
    rest = df.where(~is_min | F.col(label).isNull()).withColumn("copy", F.lit(0))
    return rest.unionByName(copies.where(F.col("copy") >= 0))


def quantile_cut(df: DataFrame, column: str, probs: list[float]) -> DataFrame:
    """Exact quantiles of one column as rows ``(p, value)``."""
    long = df.select(F.lit(column).alias("_k"), F.col(column).cast("double").alias("_v"))
    return exact_quantiles(long, "_k", "_v", probs).select("p", F.col("_v").alias("value"))
