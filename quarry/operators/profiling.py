"""Column profiles computed in one pass over a table.

Every profile here builds one ``agg`` with an expression per column (or per
column pair) and reshapes the single result row into long form with
``stack``, so the number of table scans does not grow with the number of
columns. Order statistics come from :mod:`quarry.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, NumericType, StringType)

from quarry.operators.ranking import exact_quantiles, quantile_table, ranked_values


def q(name: str) -> str:
    """Quote a column name for use inside SQL text."""
    return "`" + name.replace("`", "``") + "`"


def numeric_columns(df: DataFrame, skip_first: bool = True, exclude=()) -> list[str]:
    """Integer and floating columns (not boolean), by default without the id column."""
    fields = df.schema.fields[1:] if skip_first else df.schema.fields
    return [f.name for f in fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)
            and f.name not in exclude]


def string_columns(df: DataFrame, skip_first: bool = False, exclude=()) -> list[str]:
    fields = df.schema.fields[1:] if skip_first else df.schema.fields
    return [f.name for f in fields if isinstance(f.dataType, StringType)
            and f.name not in exclude]


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def melt(df: DataFrame, columns: list[str], name_col: str = "column_name",
         value_col: str = "value", value_type: str = "double", keep=()) -> DataFrame:
    """Columns to ``(name, value)`` rows; values cast to one type first."""
    casted = df.select(*keep, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return casted.unpivot(list(keep), columns, name_col, value_col)


def _stack(row: DataFrame, exprs_per_item: list[list[str]], names: list[str]) -> DataFrame:
    n = len(exprs_per_item)
    body = ", ".join(", ".join(item) for item in exprs_per_item)
    return row.selectExpr(f"stack({n}, {body}) AS ({', '.join(names)})")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name, row count and non-NULL count."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    items = [[f"'{c.replace(chr(39), chr(39) * 2)}'", str(i + 1),
              f"'{df.schema[c].dataType.simpleString()}'", "__rows", f"__nn{i}"]
             for i, c in enumerate(cols)]
    out = _stack(row, items, ["column_name", "position", "data_type", "row_count", "non_null"])
    return out.select("column_name", F.col("position").cast("int"), "data_type",
                      F.col("row_count").cast("long"), F.col("non_null").cast("long"))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing count and percent per column, plus a ``__total__`` row over all cells."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(cols)])
    items = [[f"'{c.replace(chr(39), chr(39) * 2)}'", f"__m{i}", "__rows"]
             for i, c in enumerate(cols)]
    items.append(["'__total__'", " + ".join(f"__m{i}" for i in range(len(cols))),
                  f"__rows * {len(cols)}"])
    out = _stack(row, items, ["column_name", "null_count", "cells"])
    return out.select("column_name", F.col("null_count").cast("long"),
                      F.try_divide(F.col("null_count") * 100.0, F.col("cells").cast("double"))
                      .alias("null_percent"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values and whether a NULL occurs, per column."""
    cols = df.columns
    row = df.agg(*[F.count_distinct(F.col(c)).alias(f"__d{i}") for i, c in enumerate(cols)],
                 *[F.bool_or(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    items = [[f"'{c.replace(chr(39), chr(39) * 2)}'", f"__d{i}", f"__n{i}"]
             for i, c in enumerate(cols)]
    out = _stack(row, items, ["column_name", "distinct_values", "has_null"])
    return out.select("column_name", F.col("distinct_values").cast("long"),
                      F.coalesce(F.col("has_null"), F.lit(False)).alias("has_null"))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and rows repeating an earlier row in every column (NULLs equal)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(F.sum("n").alias("row_count"),
                       (F.sum("n") - F.count(F.lit(1))).alias("duplicate_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows and share of rows per (column, level) of text columns, NULL included."""
    long = melt(df, columns, value_type="string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("__rows"))
    return (counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "value", "count",
                    (F.col("count") / F.col("__rows")).alias("share")))


def target_mean_by_level(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Rows and mean label per (column, level); NULL level is its own row."""
    long = melt(df, columns, name_col="column_name", value_col="level",
                value_type="string", keep=(label,))
    return (long.groupBy("column_name", "level")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double"))
                 .alias("target_mean")))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column."""
    long = melt(df, columns)
    moments = (long.where(F.col("value").isNotNull())
               .groupBy("column_name")
               .agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
                    F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
                    F.max("value").alias("max")))
    quarts = quantile_table(long, "column_name", "value", [0.25, 0.5, 0.75],
                            ["q25", "q50", "q75"])
    return (moments.join(quarts, "column_name", "left")
            .select("column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75",
                    "max"))


def fences(df: DataFrame, columns: list[str]) -> DataFrame:
    """Quartiles, median and Tukey fences per column; also returns the distinct values with counts."""
    long = melt(df, columns)
    ranked = ranked_values(long, "column_name", "value")
    qs = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75], ranked=ranked)
    wide = qs.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return wide.select("column_name", "q1", "median", "q3",
                       (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
                       (F.col("q3") + 1.5 * iqr).alias("upper_fence")), ranked


def iqr_outliers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Tukey fences and the count of values strictly outside them, per column."""
    fence, ranked = fences(df, columns)
    outside = ((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")))
    counts = (ranked.join(F.broadcast(fence), "column_name")
              .groupBy("column_name").agg(F.sum(F.when(outside, F.col("count"))).alias("outliers")))
    return (fence.join(counts, "column_name", "left")
            .select("column_name", "q1", "q3", "lower_fence", "upper_fence",
                    F.coalesce("outliers", F.lit(0)).alias("outliers")))


def box_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Quartiles, whisker ends (furthest values inside the fences) and outlier count."""
    fence, ranked = fences(df, columns)
    inside = ((F.col("value") >= F.col("lower_fence")) & (F.col("value") <= F.col("upper_fence")))
    ends = (ranked.join(F.broadcast(fence), "column_name")
            .groupBy("column_name")
            .agg(F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
                 F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
                 F.sum(F.when(~inside, F.col("count"))).alias("outliers")))
    return (fence.join(ends, "column_name", "left")
            .select("column_name", "q1", "median", "q3", "whisker_low", "whisker_high",
                    F.coalesce("outliers", F.lit(0)).alias("outliers")))


def histogram(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Equal-width counts over [min, max] per column, empty bins included.

    Bin i holds lo_i <= x < hi_i; the maximum goes to the last bin; if all
    values are equal they all fall in bin 1.
    """
    long = melt(df, columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo0"),
                                             F.max("value").alias("hi0"))
    width = (F.col("hi0") - F.col("lo0")) / bins
    near = F.floor((F.col("value") - F.col("lo0")) / width).cast("int")
    # Division may round a value across an edge, so the edges themselves decide.
    near = (near - (F.col("value") < F.col("lo0") + near * width).cast("int")
            + (F.col("value") >= F.col("lo0") + (near + 1) * width).cast("int"))
    bin_of = F.when(F.col("hi0") == F.col("lo0"), F.lit(1)).otherwise(F.least(near + 1, F.lit(bins)))
    counts = (long.join(F.broadcast(ranges), "column_name")
              .groupBy("column_name", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    grid = grid.select("column_name", "bin",
                       (F.col("lo0") + (F.col("bin") - 1) * width).alias("lo"),
                       (F.col("lo0") + F.col("bin") * width).alias("hi"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lo", "hi",
                    F.coalesce("count", F.lit(0)).alias("count")))


def pair_grid(df: DataFrame, columns: list[str], label: str, bins: int = 10) -> DataFrame:
    """Two-dimensional equal-width counts for every column pair (x before y in
    ``columns``) and class, the numbers behind a pair plot.

    Each column is cut into ``bins`` bins over its [min, max] as in
    ``histogram``; a row counts in a pair's grid when both values are set.
    Only cells that hold rows are returned. One pass finds the ranges (a
    single row of numbers); a second gives every row one cell per pair, and
    the counts are summed per task before the shuffle, so what crosses the
    network is bounded by pairs x classes x bins^2 per task.
    """
    values = [F.col(c).cast("double") for c in columns]
    ranges = df.agg(*[F.min(v).alias(f"lo{i}") for i, v in enumerate(values)],
                    *[F.max(v).alias(f"hi{i}") for i, v in enumerate(values)]).collect()[0]
    lo = [ranges[f"lo{i}"] for i in range(len(columns))]
    hi = [ranges[f"hi{i}"] for i in range(len(columns))]

    def bin_of(i: int) -> Column:
        v = values[i]
        if lo[i] is None or hi[i] == lo[i]:
            return F.when(v.isNotNull() & ~F.isnan(v), F.lit(1))
        width = F.lit((hi[i] - lo[i]) / bins)
        near = F.floor((v - F.lit(lo[i])) / width).cast("int")
        near = (near - (v < F.lit(lo[i]) + near * width).cast("int")
                + (v >= F.lit(lo[i]) + (near + 1) * width).cast("int"))
        return F.when(v.isNotNull() & ~F.isnan(v), F.least(near + 1, F.lit(bins)))

    binned = df.select(F.col(label).alias("_label"),
                       *[bin_of(i).alias(f"_b{i}") for i in range(len(columns))])
    cells = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"_b{i}").alias("bx"),
                      F.col(f"_b{j}").alias("by"))
             for i in range(len(columns)) for j in range(i + 1, len(columns))]
    counts = (binned.select("_label", F.inline(F.array(*cells)))
              .where(F.col("bx").isNotNull() & F.col("by").isNotNull())
              .groupBy("i", "j", "_label", "bx", "by").agg(F.count(F.lit(1)).alias("count")))
    names = F.array(*[F.lit(c) for c in columns])
    low = F.array(*[F.lit(x if x is not None else 0.0).cast("double") for x in lo])
    width = F.array(*[F.lit(((b - a) / bins) if a is not None else 0.0).cast("double")
                      for a, b in zip(lo, hi)])

    def edge(idx: str, b: str, offset: int) -> Column:
        return low[F.col(idx)] + (F.col(b) - 1 + offset) * width[F.col(idx)]

    return counts.select(names[F.col("i")].alias("feature_x"), names[F.col("j")].alias("feature_y"),
                         F.col("_label").alias(label), F.col("bx").alias("bin_x"),
                         F.col("by").alias("bin_y"),
                         edge("i", "bx", 0).alias("x_low"), edge("i", "bx", 1).alias("x_high"),
                         edge("j", "by", 0).alias("y_low"), edge("j", "by", 1).alias("y_high"),
                         "count")


def correlation_pairs(df: DataFrame, columns: list[str], decimals: int | None = None
                      ) -> DataFrame:
    """Pearson correlation for every ordered column pair, over rows where both are set.

    One aggregate computes the co-moments of all pairs. A constant column, or
    fewer than two rows, gives NULL instead of an error.
    """
    aggs = []
    items = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            corr = F.try_divide(F.regr_sxy(xa, xb), F.sqrt(F.regr_sxx(xa, xb) * F.regr_syy(xa, xb)))
            corr = F.when(F.regr_count(xa, xb) >= 2, corr)
            aggs.append(corr.alias(f"__c{i}_{j}"))
    row = df.agg(*aggs)
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            k = f"__c{min(i, j)}_{max(i, j)}"
            items.append([f"'{a}'", f"'{b}'", k])
    out = _stack(row, items, ["col_a", "col_b", "correlation"])
    corr = F.col("correlation")
    if decimals is not None:
        corr = F.round(corr, decimals)
    return out.select("col_a", "col_b", corr.alias("correlation"))
