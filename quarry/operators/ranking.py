"""Exact order statistics without gathering a column into one task.

``percentile`` in Spark keeps a map of distinct values per group and merges
it in a single task, which is fine for low-cardinality columns but not for a
continuous column with billions of distinct values. Here the values are
range-partitioned and sorted instead; each row's rank is its position inside
its partition plus the number of same-key rows in earlier partitions, taken
from a small per-partition count table. The sorted, indexed frame is
checkpointed to the shared checkpoint folder so every later use sees the
same partitioning, and a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

_LOCAL_MASK = (1 << 33) - 1


def _in_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """The rows sorted over partitions, with the partition number, stored for several uses."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
            .checkpoint(eager=True))


def _add_offsets(ordered: DataFrame, key: str, amount: Column, extra: Column) -> DataFrame:
    """Add ``_offset``: the sum of ``amount`` over earlier partitions of a key; and ``extra`` per block."""
    blocks = ordered.groupBy("_pid", key).agg(F.sum(amount).alias("_sum"), extra.alias("_first"))
    before = (Window.partitionBy(key).orderBy("_pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    return ordered.join(F.broadcast(blocks.select("_pid", key, "_first", "_offset")), ["_pid", key])


def ranked_rows(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """All rows with ``rank`` 0..n-1 within ``key`` (not NULL) by the columns of ``order``.

    Rows equal in those columns get consecutive ranks.
    """
    placed = _add_offsets(_in_ranges(df, [key, *order]), key, F.lit(1), F.min("_local"))
    rank = F.col("_local") - F.col("_first") + F.col("_offset")
    return placed.select(*df.columns, rank.alias("rank"))


def ranked_values(long_df: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct values as ``(key, value, rank, count)``: rows of a value have ranks from ``rank`` on.

    NULL values are dropped. Rows are counted per value before the sort, so a value that most
    rows share reaches it as one row.
    """
    counts = (long_df.select(key, F.col(value).cast("double").alias(value))
              .where(F.col(value).isNotNull() & ~F.isnan(value))
              .groupBy(key, value).agg(F.count("*").alias("count")))
    placed = _add_offsets(_in_ranges(counts, [key, value]), key, F.col("count"), F.min("_local"))
    within = Window.partitionBy("_pid", key).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    rank = F.col("_offset") + F.coalesce(F.sum("count").over(within), F.lit(0))
    return placed.select(key, value, rank.alias("rank"), "count")


def exact_quantiles(long_df: DataFrame, key: str, value: str, probs: list[float],
                    ranked: DataFrame | None = None) -> DataFrame:
    """Linearly interpolated quantiles per key: rows ``(key, p, value)``.

    The p quantile of sorted x_0..x_{n-1} is x at h = p(n - 1), interpolated
    between x_floor(h) and x_ceil(h), as in the usual type-7 definition.
    """
    ranked = ranked if ranked is not None else ranked_values(long_df, key, value)
    sizes = ranked.groupBy(key).agg(F.sum("count").alias("n"))
    wanted = (sizes.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
              .withColumn("h", F.col("p") * (F.col("n") - 1)))
    positions = wanted.select(key, "p", "h", F.explode(F.array_distinct(F.array(
        F.floor("h").cast("long"), F.ceil("h").cast("long")))).alias("at"))
    picked = (ranked.join(F.broadcast(positions), key)
              .where((F.col("at") >= F.col("rank")) & (F.col("at") < F.col("rank") + F.col("count"))))
    agg = picked.groupBy(key, "p", "h").agg(
        F.min_by(value, "at").alias("v_lo"), F.max_by(value, "at").alias("v_hi"),
        F.min("at").alias("r_lo"))
    interp = F.col("v_lo") + (F.col("h") - F.col("r_lo")) * (F.col("v_hi") - F.col("v_lo"))
    return agg.select(key, "p", interp.alias(value))


def quantile_table(long_df: DataFrame, key: str, value: str, probs: list[float],
                   names: list[str]) -> DataFrame:
    """Quantiles pivoted to one row per key, with a column per name (same order as probs)."""
    q = exact_quantiles(long_df, key, value, probs)
    cols = [F.max(F.when(F.col("p") == float(p), F.col(value))).alias(n)
            for p, n in zip(probs, names)]
    return q.groupBy(key).agg(*cols)


def running_totals(df: DataFrame, order: str, sums: list[str], descending: bool = True
                   ) -> DataFrame:
    """Cumulative sums of ``sums`` over all rows ordered by ``order`` (ties share).

    Rows are range-partitioned on ``order``; each partition's totals form a
    small table whose prefix sums are broadcast back as offsets, so no single
    task holds the whole ordered table. Input rows should be unique on
    ``order`` (aggregate first), which makes ties irrelevant.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    key = F.col(order).desc() if descending else F.col(order).asc()
    ordered = (df.repartitionByRange(parts, key)
               .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    totals = ordered.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0))
                                      .alias(f"_o_{c}") for c in sums])
    within = Window.partitionBy("_pid").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = ordered.join(F.broadcast(offsets), "_pid")
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(within) + F.col(f"_o_{c}"))
    return out.drop("_pid", *[f"_o_{c}" for c in sums])
