"""CSV files without a declared schema: reading them and finding each column's type.

The type follows from every value in the file, not from a sample. Each task reduces its rows to a
few counts per column, and adding up these counts settles the type, so a late odd value is seen
however large the file is. Fields may hold line breaks, which rules out splitting a file; files
are written with a bounded number of rows instead, and each is read by a task of its own.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import Tables

MODELLING_TABLES = ["passengers", "patients", "loan_applications", "shopper_purchases"]
ROWS_PER_FILE = 500_000
QUOTING = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
WHOLE = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def write_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated files with a header each into a new folder; NULL becomes an empty field."""
    df.write.options(**QUOTING).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns that the header names, as text, with commas, quotes and line breaks inside fields intact."""
    return spark.read.options(**QUOTING).option("multiLine", True).csv(path)


def kind_of(filled: Column, whole: Column, numbers: Column) -> Column:
    """'whole', 'decimal' or 'text', from counts of values."""
    return F.when((filled > 0) & (whole == filled), "whole").when((filled > 0) & (numbers == filled), "decimal").otherwise("text")


def column_kinds(df: DataFrame) -> DataFrame:
    """Rows, missing values and the kind of each text column, in one pass over the table.

    NULL and empty text are missing. Whole numbers beyond 64 bits count as decimal; a column without
    values is text.
    """
    counts = []
    for c in df.columns:
        value = F.col(f"`{c.replace('`', '``')}`")
        filled = F.coalesce(value != "", F.lit(False))
        counts.append(F.struct(
            F.lit(c).alias("column_name"), F.count("*").alias("row_count"), F.count_if(filled).alias("filled"),
            F.count_if(filled & value.rlike(WHOLE) & value.try_cast("bigint").isNotNull()).alias("whole"),
            F.count_if(filled & value.rlike(NUMBER)).alias("numbers")))
    found = df.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
    return found.select("column_name", "row_count", (F.col("row_count") - F.col("filled")).alias("missing"),
                        kind_of(F.col("filled"), F.col("whole"), F.col("numbers")).alias("kind"))


def typed(df: DataFrame, kinds: DataFrame) -> DataFrame:
    """The table with its whole and decimal columns as numbers and missing values as NULL."""
    types = {"whole": "bigint", "decimal": "double", "text": "string"}
    found = {row["column_name"]: types[row["kind"]] for row in kinds.collect()}  # one row per column
    quoted = {c: f"`{c.replace('`', '``')}`" for c in df.columns}
    return df.select(*[F.nullif(F.col(quoted[c]), F.lit("")).cast(found[c]).alias(c) for c in df.columns])


def run_csv_inferred_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the modelling tables as CSV, read them back without a schema and report each column's type."""
    folder = scratch_path(spark, f"csv-{uuid.uuid4().hex}")
    reports = []
    for name in MODELLING_TABLES:
        write_csv(Tables(spark, base_dir)[name], f"{folder}/{name}")
        found = column_kinds(read_csv_as_text(spark, f"{folder}/{name}"))
        reports.append(found.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
