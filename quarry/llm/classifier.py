"""Quality classifier over supervised subword embeddings.

A document is the average of learned vectors of its hashed words and character n-grams; a
softmax layer turns that average into class probabilities. Both are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled documents. Scoring
needs only one number per feature, since the softmax layer is linear in the average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import read_table, with_fields
from quarry.llm.words import BYTE_VALUES, U64, blocks, mix, span_hashes, text_buffers, word_spans

#: Hash buckets for each kind of feature: words, pairs of neighbouring words, character n-grams.
BUCKETS = 1 << 12
KINDS = 3
GRAM = 3
DIMENSIONS = 8
#: Labelled documents of each class that the model is fitted on at most.
SAMPLE = 4000
THRESHOLD = 0.7
#: Text scored at once; its features take some fifty times as much memory.
SCORED_BYTES = 1 << 18


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all words, word pairs and n-grams of the texts, and the text of each.

    A pair is hashed from the difference of its words' hashes, so that a word said twice in
    a row falls into the same bucket whatever the word is.
    """
    data, offsets = text_buffers(column)
    starts, ends, word_offsets = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(word_offsets))
    near = np.flatnonzero(row[1:] == row[:-1])
    found, rows = [words, mix(words[near + 1] - words[near])], [row, row[near]]
    if len(data) >= GRAM:
        joined = np.zeros(len(data) - GRAM + 1, U64)
        for step in range(GRAM):
            joined = joined * U64(31) + BYTE_VALUES[data[step:len(data) - GRAM + 1 + step]]
        row = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(offsets))
        whole = row[GRAM - 1:] == row[:len(row) - GRAM + 1]
        found, rows = [*found, mix(joined[whole])], [*rows, row[:len(whole)][whole]]
    buckets = [(x % U64(BUCKETS)).astype(np.int32) + np.int32(i * BUCKETS) for i, x in enumerate(found)]
    return np.concatenate(buckets), np.concatenate(rows)


def feature_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct buckets of each labelled text with their shares, as packed arrays."""
    for batch in batches:
        made = []
        for text, label in zip(batch["text"], batch["label"]):
            found, _ = features(pa.array([text], pa.string()))
            bucket, count = np.unique(found, return_counts=True)
            share = (count / max(count.sum(), 1)).astype(np.float32)
            made.append((int(label), bucket.astype(np.int32).tobytes(), share.tobytes()))
        yield pd.DataFrame(made, columns=["label", "buckets", "shares"])


def train(rows: list, epochs: int = 6, rate: float = 20.0, seed: int = 5) -> np.ndarray:
    """Class weights of every bucket, from (label, buckets, shares) rows.

    Rows are visited in a seeded order; each step follows the gradient of one document's
    cross-entropy, with both classes weighing alike.
    """
    order = np.random.default_rng(seed)
    vectors = order.normal(0, 0.1, (KINDS * BUCKETS, DIMENSIONS))
    layer = order.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    data = [(r["label"], np.frombuffer(r["buckets"], np.int32),
             np.frombuffer(r["shares"], np.float32).astype(float)) for r in rows]
    sizes = np.bincount([x[0] for x in data], minlength=2)
    if not sizes.all():
        certain = 50.0 * np.sign(sizes[1] - sizes[0])
        return np.tile([0.0, certain], (KINDS * BUCKETS + 1, 1))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in order.permutation(len(data)):
            label, bucket, share = data[i]
            hidden = share @ vectors[bucket]
            scores = hidden @ layer + bias
            chance = np.exp(scores - scores.max())
            error = chance / chance.sum()
            error[label] -= 1
            error *= len(data) / (2 * sizes[label])
            back = layer @ error
            layer -= 0.01 * step * np.outer(hidden, error)
            bias -= 0.001 * step * error
            vectors[bucket] -= step * np.outer(share, back)
    return np.vstack([vectors @ layer, bias])


def fit_quality(labelled: DataFrame) -> np.ndarray:
    """Fit on all given texts (text, label 0 or 1), which ``training_rows`` bounds.

    Rows with another or no label are passed over. Without rows of both classes every text
    gets the class there is, or an even score.
    """
    known = labelled.where(F.col("label").isin(0, 1)).select("text", F.col("label").cast("int").alias("label"))
    rows = known.mapInPandas(feature_shares, "label int, buckets binary, shares binary")
    return train(sorted(rows.collect(), key=lambda r: (r["label"], r["buckets"], r["shares"])))


def mean_margins(texts: pa.Array, margin: np.ndarray) -> np.ndarray:
    """The average margin of the features of each text; a text without features has 0."""
    made = [np.zeros(0)]
    for start, end in blocks(texts, SCORED_BYTES):
        bucket, row = features(texts[start:end])
        total = np.bincount(row, weights=margin[bucket], minlength=end - start)
        made.append(total / np.maximum(np.bincount(row, minlength=end - start), 1))
    return np.concatenate(made)


def score_texts(text: Column, weights: np.ndarray) -> Column:
    """The probability of class 1 for each whole text; null texts count as empty."""
    bias = weights[-1, 1] - weights[-1, 0]
    margin = (weights[:-1, 1] - weights[:-1, 0]).astype(np.float32)

    def score(texts: pa.Array) -> pa.Array:
        logits = mean_margins(texts, margin) + bias
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -50, 50))), pa.float64())

    return F.arrow_udf(score, "double")(text)


def classify_quality(docs: DataFrame, labelled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) by text.

    ``labelled`` has ``text`` and ``label`` (0 or 1). Only the text is an input of the score: a
    null or empty text gets the same score everywhere, and repeated rows are scored alike.
    Columns of ``docs`` with the added names are replaced.
    """
    made = F.struct(score_texts(docs["text"], fit_quality(labelled)).alias("score"))
    scored = with_fields(docs.drop("predicted"), made, ["score"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def training_rows(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 5) -> tuple[Column, DataFrame]:
    """Whether a document is held out, and at most ``sample`` labelled texts of each class among the others.

    The quarter of documents whose id has remainder 2 by its checksum is never learned from. The
    sample is the documents whose ids have the smallest seeded hashes, the same on every run. It is
    drawn from ids alone, so that only its own texts are read and sent.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    marks = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    known = docs.where(~held_out).select("doc_id").distinct().join(marks, "doc_id")
    order = F.xxhash64(F.lit(seed), "doc_id")
    picked = [known.where(F.col("label") == label).orderBy(order, "doc_id").limit(sample) for label in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    return held_out, texts.select("text", "label")


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out, labelled = training_rows(docs, read_table(spark, folder, "labels"))
    scored = classify_quality(docs.withColumn("held_out", held_out), labelled)
    return scored.select("doc_id", "held_out", "score", "predicted")
