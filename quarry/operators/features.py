"""Feature engineering: derived columns, cleaning, encodings and scalers.

Fitted steps (scalers, imputers, level lists) aggregate the training rows
into a one-row or one-row-per-level statistics frame, which is bounded by the
number of columns and levels and is broadcast back onto any frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import attach_row
from quarry.operators.ranking import exact_quantiles

# Title spellings merged into common ones, and rare titles grouped as "Other".
TITLE_SYNONYMS = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}
RARE_TITLES = ["Capt", "Col", "Major", "Dr", "Rev", "Dona", "Jonkheer", "Don"]
TITLE_PATTERN = r" ([A-Za-z]+)\."

# Family size bands: right-closed (low, high] intervals and their labels.
FAMILY_BANDS = [(0, 1, "Alone"), (1, 4, "Small"), (4, 7, "Medium"), (7, 20, "Large")]


def title_of(name: str = "name") -> Column:
    """Title from 'Surname, Title. Given': letters after a space and before a period."""
    raw = F.nullif(F.regexp_extract(F.col(name), TITLE_PATTERN, 1), F.lit(""))
    out = F.when(raw.isin(*RARE_TITLES), "Other")
    for old, new in TITLE_SYNONYMS.items():
        out = out.when(raw == old, new)
    return out.otherwise(raw)


def right_closed_band(x: Column, bands=FAMILY_BANDS) -> Column:
    """Label of the (low, high] band holding x; NULL outside every band."""
    out = None
    for low, high, label in bands:
        cond = (x > low) & (x <= high)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def family_size_features(df: DataFrame) -> DataFrame:
    size = F.col("sib_sp") + F.col("parch") + 1
    return (df.withColumn("family_size", size.cast("int"))
            .withColumn("is_alone", F.when(F.col("family_size") == 1, "Y").otherwise("N"))
            .withColumn("family_group", right_closed_band(F.col("family_size"))))


def sentinel_to_null(df: DataFrame, sentinel: str = "unknown") -> DataFrame:
    """Replace the exact sentinel string with NULL in every string column."""
    return df.select(*[
        F.nullif(F.col(f.name), F.lit(sentinel)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in df.schema.fields])


def quintile_groups(df: DataFrame, column: str, name: str, pad: float = 0.1) -> DataFrame:
    """Cut a column into Q1..Q5 at its exact quintiles; the top edge is max + pad.

    Q1 holds e0 <= x <= e1, Qi holds e(i-1) < x <= ei; equal values share a group.
    """
    long = df.select(F.lit(column).alias("_k"), F.col(column).cast("double").alias("_v"))
    qs = exact_quantiles(long, "_k", "_v", [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])
    edges = qs.groupBy().agg(*[F.max(F.when(F.col("p") == p, F.col("_v"))).alias(f"_e{i}")
                               for i, p in enumerate([0.0, 0.2, 0.4, 0.6, 0.8, 1.0])])
    edges = edges.withColumn("_e5", F.col("_e5") + pad)
    x = F.col(column)
    group = F.when((x >= F.col("_e0")) & (x <= F.col("_e1")), "Q1")
    for i in range(2, 6):
        group = group.when((x > F.col(f"_e{i - 1}")) & (x <= F.col(f"_e{i}")), f"Q{i}")
    out = attach_row(df, edges).withColumn(name, group)
    return out.drop(*[f"_e{i}" for i in range(6)])


def yes_no_to_int(c: str) -> Column:
    return F.when(F.col(c) == "Yes", 1).when(F.col(c) == "No", 0).cast("int")


def level_lists(df: DataFrame, columns: list[str], max_levels: int = 10_000) -> dict:
    """Sorted distinct non-NULL levels of categorical columns.

    Level lists become column names, so they must reach the driver; they are
    bounded by the columns' cardinality and checked against ``max_levels``.
    """
    long = df.select(*columns).unpivot([], columns, "c", "v").where(F.col("v").isNotNull())
    rows = long.distinct().limit(max_levels * len(columns) + 1).collect()
    if len(rows) > max_levels * len(columns):
        raise ValueError("too many levels for indicator columns")
    out = {c: [] for c in columns}
    for r in rows:
        out[r.c].append(r.v)
    return {c: sorted(v) for c, v in out.items()}


def one_hot_columns(df: DataFrame, levels: dict, drop_first: bool = True) -> DataFrame:
    """One 0/1 column ``<column>_<level>`` per level (the first dropped if asked)."""
    cols = []
    for c, lv in levels.items():
        for level in (lv[1:] if drop_first else lv):
            cols.append(F.when(F.col(c) == level, 1).otherwise(0).alias(f"{c}_{level}"))
    return df.select("*", *cols)


def standardize(train: DataFrame, frames: list[DataFrame], columns: list[str],
                population: bool = True) -> list[DataFrame]:
    """(x - mean) / sd with statistics of ``train``; a zero deviation scales by 1."""
    sd = F.stddev_pop if population else F.stddev_samp
    stats = train.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                      *[sd(c).alias(f"_s_{c}") for c in columns])
    out = []
    for frame in frames:
        joined = attach_row(frame, stats)
        for c in columns:
            scale = F.when(F.col(f"_s_{c}") > 0, F.col(f"_s_{c}")).otherwise(F.lit(1.0))
            joined = joined.withColumn(c, (F.col(c) - F.col(f"_m_{c}")) / scale)
        out.append(joined.drop(*[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns]))
    return out


def min_max_scale(train: DataFrame, frames: list[DataFrame], columns: list[str]
                  ) -> list[DataFrame]:
    """(x - min) / (max - min) with training statistics; a constant column maps to 0."""
    stats = train.agg(*[F.min(c).alias(f"_lo_{c}") for c in columns],
                      *[F.max(c).alias(f"_hi_{c}") for c in columns])
    out = []
    for frame in frames:
        joined = attach_row(frame, stats)
        for c in columns:
            span = F.col(f"_hi_{c}") - F.col(f"_lo_{c}")
            joined = joined.withColumn(
                c, F.when(span > 0, (F.col(c) - F.col(f"_lo_{c}")) / span).otherwise(F.lit(0.0)))
        out.append(joined.drop(*[f"_lo_{c}" for c in columns], *[f"_hi_{c}" for c in columns]))
    return out
