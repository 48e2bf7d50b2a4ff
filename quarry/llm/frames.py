"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """Add the named fields of one struct expression as columns.

    A column of ``df`` with one of these names is replaced.
    """
    kept = [c for c in df.columns if c.lower() not in {n.lower() for n in names}]
    made = df.select(*[df[c] for c in kept], struct.alias("__made"))
    return made.select(*kept, *[F.col("__made")[n].alias(n) for n in names])


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """The table with all columns but the ``used`` ones renamed, and expressions that name them back.

    Operators work on the renamed table, so that no name of a user's column meets one of theirs.
    """
    names = [c if c in used else f"__own{i}" for i, c in enumerate(df.columns)]
    return df.toDF(*names), [F.col(name).alias(c) for name, c in zip(names, df.columns)]


def comparable(df: DataFrame) -> list[Column]:
    """All columns in a form that can be hashed and sorted; those that hold maps become JSON."""
    return [F.to_json(F.struct(df[f.name])) if "map<" in f.dataType.simpleString() else df[f.name]
            for f in df.schema]


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``__block``: documents dealt evenly into blocks of about ``block_bytes`` of text.

    The block follows from the row's content, so a task that runs again deals its rows alike.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64(*comparable(docs)), F.lit(1 + size // block_bytes))
    return docs.withColumn("__block", block.cast("int"))
