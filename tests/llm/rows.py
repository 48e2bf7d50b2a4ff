"""Small tables that the tests build, with odd rows. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone of the light and morning quiet bridge a walker under green hill door table seven".split()


def prose(seed: int, count: int = 80) -> str:
    """Random words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + (str(pick.randrange(50)) if pick.random() < 0.5 else "") for _ in range(count))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A documents table with columns whose names clash with what the operators add."""
    made = [(i, text, source, -1, "x") for i, text, source in rows]
    return spark.createDataFrame(made, "doc_id long, text string, source string, size int, score string")


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null ids, texts and sources, empty and very long texts, ties and repeated rows."""
    long = prose(1, 30_000)
    return documents(spark, [(1, prose(2), "a"), (1, prose(2), "a"), (None, prose(3), None), (2, None, "b"),
                             (3, "", None), (4, " \n\t ", "a"), (5, long, "b"), (6, prose(2), "a"),
                             (7, "one", None), (8, "Ünï 日本語 🙂 <|endoftext|>  a", "c")])
