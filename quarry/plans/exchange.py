"""Tables handed to people and other tools: a wide store panel, declared category levels, printed figures."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import Tables

PANEL_KEYS = ["store_nbr", "sale_date"]
#: Levels of the bank's categories in order; the first level of the label is the positive class.
CATEGORY_LEVELS = {
    "education": ["primary", "secondary", "tertiary"],
    "month": ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"],
    "y": ["yes", "no"],
}
SUMMARY_COLUMNS = ["age", "purchase_amount_usd", "review_rating", "previous_purchases"]
#: Digits after the point that sums keep.
SCALE = 6


# ------------------------------------------------------------------------------ wide panel

def column_names(labels: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each label: the label itself, numbered where only case tells it from another name."""
    names, used = {}, {c.lower() for c in taken}
    for label in sorted(labels):
        name, number = label, 2
        while name.lower() in used:
            name, number = f"{label} ({number})", number + 1
        used.add(name.lower())
        names[label] = name
    return names


def quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def to_wide(rows: DataFrame, keys: list[str], label: str, value: str) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    """One row per key with a column per label, the rows of doubled cells, and each label's column.

    A cell with several rows stays empty and all its rows are conflicts. Rows are dealt by the keys
    once, which serves both the check for doubled cells and the wide table.
    """
    labels = [r[0] for r in rows.select(label).where(F.col(label).isNotNull()).distinct().collect()]  # they become columns
    names = column_names(labels, keys)
    times = F.count("*").over(Window.partitionBy(*keys, label))
    counted = rows.repartition(*keys).withColumn("_times", times)
    cells = [F.max(F.when((F.col(label) == name) & (F.col("_times") == 1), F.col(value))).alias(names[name]) for name in names]
    wide = counted.groupBy(*keys).agg(*cells or [F.count("*").alias("_none")]).drop("_none")
    return wide, counted.where("_times > 1").drop("_times"), names


def to_long(wide: DataFrame, keys: list[str], label: str, value: str, names: dict[str, str]) -> DataFrame:
    """One row per cell of a wide table, empty cells included."""
    cells = [F.struct(F.lit(name).alias(label), quoted(column).cast("double").alias(value)) for name, column in names.items()]
    none = F.array().cast(f"array<struct<{label}:string,{value}:double>>")
    return wide.select(*keys, F.explode(F.array(*cells) if cells else none).alias("_cell")).select(*keys, "_cell.*")


def exchange_panel(sales: DataFrame, folder: str) -> DataFrame:
    """Write the wide store panel and its conflicts, and read the panel back into long form."""
    wide, conflicts, names = to_wide(sales, PANEL_KEYS, "family", "sales")
    wide.write.parquet(f"{folder}/panel")
    conflicts.write.parquet(f"{folder}/conflicts")
    return to_long(sales.sparkSession.read.parquet(f"{folder}/panel"), PANEL_KEYS, "family", "sales", names)


def run_store_panel_exchange(spark: SparkSession, base_dir: str) -> DataFrame:
    return exchange_panel(Tables(spark, base_dir).store_daily, scratch_path(spark, f"panel-{uuid.uuid4().hex}"))


# ------------------------------------------------------------------------------ declared levels

def level_positions(df: DataFrame, id_column: str, levels: dict[str, list[str]]) -> DataFrame:
    """The position of each value in its column's declared list, from 1; NULL for undeclared values."""
    place = lambda c: F.nullif(F.array_position(F.array(*[F.lit(x) for x in levels[c]]), F.col(c)), F.lit(0)).cast("int")
    return df.select(id_column, *[place(c).alias(f"{c}_level") for c in levels])


def undeclared_values(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Values that no list declares, with their numbers of rows."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col(c).isin(levels[c]).alias("known"))
                                 for c in levels]))
    return df.select(values.alias("v")).where("not v.known").groupBy("v.column_name", "v.value").agg(F.count("*").alias("rows"))


def run_declared_category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the bank's undeclared values under the shared folder; return all contacts' level positions."""
    contacts = Tables(spark, base_dir).bank_contacts
    undeclared_values(contacts, CATEGORY_LEVELS).write.parquet(scratch_path(spark, f"undeclared-{uuid.uuid4().hex}"))
    return level_positions(contacts, "contact_id", CATEGORY_LEVELS)


# ------------------------------------------------------------------------------ printed summary

def as_text(hundredths: int) -> str:
    """A number of hundredths with thousands separators and two decimals, the same on every machine."""
    whole, rest = divmod(abs(hundredths), 100)
    return f"{'-' if hundredths < 0 else ''}{whole:,}.{rest:02d}"


def hundredths(above: int, below: int) -> int:
    """above / below in hundredths, rounded half away from zero."""
    found = (200 * abs(above) + below) // (2 * below)
    return found if above >= 0 else -found


def root_hundredths(above: int, below: int) -> int:
    """The square root of above / below in hundredths, rounded half up."""
    return (math.isqrt(40_000 * above // below) + 1) // 2


def summary_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each column, ready to print.

    The table is reduced to exact sums of whole numbers, one row in all; only these are divided
    and rounded, so the last printed digit is right.
    """
    unit = 10 ** SCALE
    parts = {}
    for c in columns:
        exact = (F.col(c).cast("string").cast(f"decimal(18,{SCALE})") * unit).cast("decimal(18,0)")
        parts |= {f"{c} n": F.count(exact), f"{c} sum": F.sum(exact), f"{c} squares": F.sum(exact * exact),
                  f"{c} min": F.min(exact), f"{c} max": F.max(exact)}
    row = df.agg(*[part.alias(name) for name, part in parts.items()]).first()
    lines = {name: [] for name in ("count", "mean", "stddev", "min", "max")}
    for c in columns:
        n, total, squares, low, high = (None if row[f"{c} {x}"] is None else int(row[f"{c} {x}"]) for x in ("n", "sum", "squares", "min", "max"))
        lines["count"].append(as_text(100 * n))
        lines["mean"].append(as_text(hundredths(total, n * unit)) if n else None)
        lines["stddev"].append(as_text(root_hundredths(n * squares - total * total, n * (n - 1) * unit * unit)) if n > 1 else None)
        lines["min"].append(as_text(hundredths(low, unit)) if n else None)
        lines["max"].append(as_text(hundredths(high, unit)) if n else None)
    schema = ", ".join(f"{c} string" for c in ["summary", *columns])
    return df.sparkSession.createDataFrame([(name, *values) for name, values in lines.items()], schema)


def run_shopper_summary_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary_text(Tables(spark, base_dir).shopper_purchases, SUMMARY_COLUMNS)
