"""A text corpus made ready for training: filtered, freed of copies, mixed and tokenized.

Every stage takes (spark, docs, folder) and works on all documents that the stage before it
kept. ``folder`` holds the ``labels`` table that the quality classifier learns from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_texts
from quarry.llm.classifier import classify_quality, training_rows
from quarry.llm.frames import read_table, set_aside
from quarry.llm.group_matrix import one_of_each
from quarry.llm.mixing import mix_sources
from quarry.llm.relative_parse import remove_repeats
from quarry.session import scratch_path

#: Documents that score below are rejected.
LEAST_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    plain, own = set_aside(docs, "doc_id", "text")
    _, labelled = training_rows(plain, read_table(spark, folder, "labels"))
    return classify_quality(plain, labelled, LEAST_QUALITY).where("predicted = 1").select(*own)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; other texts stay as they are."""
    plain, own = set_aside(docs, "text")
    left = remove_repeats(plain, keep_layout=True).withColumnRenamed("kept_text", "text").select(*own)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    plain, own = set_aside(docs, "source", "text")
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return mix_sources(plain).select(*own, copies.alias("__copy")).drop("__copy")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    coded = encode_texts(docs)
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")).drop("text")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's rows are stored for the next."""
    docs = read_table(spark, folder, "documents")
    place = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
