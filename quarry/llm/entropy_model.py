"""Language-model scores from a hashed maximum-entropy model with class-factored softmax.

Words fall into a few classes by their endings. The chance of a word is the chance of its class
after the words before it, times the chance of the word within its class.

The class softmax has hashed features: the word before, the pair before, and the words two and
three back (skips). All partitions improve its weights by gradient steps on their own part of
the corpus; Spark sums the updates.

The softmax within a class has a feature for every word and for every pair of a word and the one
before it, so it grows with the corpus. A feature seen n times after a context
weighs log(1 + n / (PRIOR * chance without it)), which gives smoothed relative counts. The
softmax's denominator then follows from how often the context was followed by the class, and no
other word of the class is looked at. These counts are summed in shards, of which there are as
many as the corpus needs; every block of texts gets back the counts of its own features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.frames import in_blocks, read_table
from quarry.llm.words import BYTE_VALUES, U64, blocks, mix, span_hashes, text_buffers, word_spans
from quarry.session import checkpoint_dir

CLASSES = 16
#: Hash buckets of each of the four features.
BUCKETS = 4096
FEATURES = 4
#: Passes over the training texts, and tokens in a gradient step.
ROUNDS = 2
STEP_TOKENS = 1 << 16
#: Text that is scored together with the counts of its features.
BLOCK_BYTES = 6 << 20
#: Text for which the corpus gets one more shard of counts, and the n-gram buckets of a shard.
SHARD_BYTES, SHARD_BUCKETS = 4 << 20, 1 << 23
#: Occurrences that the chance without a context counts for.
PRIOR = 8.0
END = U64(0x5DEECE66D)
LOWER = np.arange(256)
LOWER[65:91] += 32


class Tokens(NamedTuple):
    """Tokens of several texts: word hashes, classes and len+1 offsets of the texts."""

    words: np.ndarray
    classes: np.ndarray
    rows: np.ndarray


def read_tokens(column: pa.Array) -> Tokens:
    """All words of the texts with A-Z lower-cased, each text followed by an end token."""
    data, offsets = text_buffers(column)
    starts, ends, rows = word_spans(data, offsets)
    last = LOWER[data[ends - 1]]
    second = np.where(ends - starts > 1, LOWER[data[np.maximum(ends - 2, 0)]], 0)
    classes = (mix(BYTE_VALUES[last] + BYTE_VALUES[second] * U64(31)) % U64(CLASSES)).astype(np.int32)
    return Tokens(np.insert(span_hashes(data, starts, ends, lower=True), rows[1:], END),
                  np.insert(classes, rows[1:], 0), rows + np.arange(len(rows)))


def words_back(tokens: Tokens, most: int) -> list[np.ndarray]:
    """The words one to ``most`` places before every token, 0 where the text starts later."""
    count = len(tokens.words)
    place = np.arange(count) - np.repeat(tokens.rows[:-1], np.diff(tokens.rows))
    back = []
    for step in range(1, most + 1):
        earlier = np.zeros(count, U64)
        earlier[step:] = tokens.words[:-step] if count > step else 0
        back.append(np.where(place >= step, earlier, U64(0)))
    return back


def context(tokens: Tokens) -> np.ndarray:
    """Feature buckets of every token for the class softmax, one row per feature."""
    back = words_back(tokens, 3)
    values = [back[0], back[0] * U64(3) + back[1], back[1], back[2]]
    return np.stack([(mix(v) % U64(BUCKETS)).astype(np.int64) + i * BUCKETS for i, v in enumerate(values)])


def ngrams(tokens: Tokens, shards: int) -> np.ndarray:
    """Buckets of the word before every token together with the token, then together with its class."""
    before = words_back(tokens, 1)[0]
    values = [before * U64(5) + tokens.words, before * U64(7) + BYTE_VALUES[tokens.classes]]
    return np.concatenate([mix(v) % U64(shards * SHARD_BUCKETS) for v in values])


def class_chances(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each column of feature buckets."""
    scores = weights[found[0]]
    for feature in found[1:]:
        scores += weights[feature]
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    return scores / scores.sum(1, keepdims=True)


def improve(weights: np.ndarray, seen: np.ndarray, tokens: Tokens, rate: float) -> None:
    """Gradient steps over the tokens; each feature moves by its mean error. Changes its inputs."""
    found = context(tokens)
    for start in range(0, found.shape[1], STEP_TOKENS):
        part = found[:, start:start + STEP_TOKENS]
        classes = tokens.classes[start:start + STEP_TOKENS]
        error = -class_chances(weights, part)
        error[np.arange(len(classes)), classes] += 1
        error = np.ascontiguousarray(error.T, float)
        step = np.concatenate([[np.bincount(slot - i * BUCKETS, error[c], BUCKETS) for c in range(CLASSES)]
                               for i, slot in enumerate(part)], axis=1).T
        count = np.bincount(part.ravel(), minlength=len(weights))
        weights += (rate * step / (count + 20.0)[:, None]).astype(np.float32)
        seen += count


def train_classes(texts: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Weights (feature bucket by class) of the class softmax, fitted on all texts.

    In each round every partition starts from the shared weights and goes once through its own
    texts; the results are averaged by how often each feature occurred.
    """
    weights = np.zeros((FEATURES * BUCKETS, CLASSES), np.float32)
    names = [f"w{c}" for c in range(CLASSES)]
    schema = "feature int, seen double, " + ", ".join(f"{n} double" for n in names)
    for round_number in range(rounds):
        shared, rate = texts.sparkSession.sparkContext.broadcast(weights), 2.0 / (1 + round_number)

        def update(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            own, seen = shared.value.copy(), np.zeros(FEATURES * BUCKETS)
            for batch in batches:
                for start, end in blocks(batch["text"]):
                    improve(own, seen, read_tokens(batch["text"][start:end]), rate)
            met = np.flatnonzero(seen)
            columns = [pa.array(met.astype(np.int32)), pa.array(seen[met])]
            columns += [pa.array(own[met, c] * seen[met]) for c in range(CLASSES)]
            yield pa.RecordBatch.from_arrays(columns, ["feature", "seen", *names])

        moved = (texts.select("text").mapInArrow(update, schema)
                 .groupBy("feature").agg(F.sum("seen"), *[F.sum(n) for n in names]).collect())
        weights = weights.copy()
        for feature, seen, *sums in moved:
            weights[feature] = np.array(sums) / seen
    return weights


def word_counts(texts: DataFrame) -> DataFrame:
    """The class and the exact number of occurrences of every word of the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch["text"], BLOCK_BYTES):
                tokens = read_tokens(batch["text"][start:end])
                word, first, own = np.unique(tokens.words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "class": tokens.classes[first], "own": own})

    found = texts.select("text").mapInArrow(count, "word long, class int, own long")
    return found.groupBy("word").agg(F.first("class").alias("class"), F.sum("own").alias("count"))


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, all low bytes first, so that small numbers compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``packed`` turned into bytes."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def distinct(values: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order, and how many of each are ``learned``."""
    found, at = np.unique(values, return_inverse=True)
    return found, np.bincount(at, learned, len(found)).astype(np.uint32)


def feature_counts(placed: DataFrame, shards: int) -> DataFrame:
    """Occurrences in the learned texts of each block's words and n-grams, as (__block, shard, words, ngrams).

    Counts come in the order of a block's distinct values. Words are told apart by 64 bits and
    dealt to shards by ranges of them; each shard has its own range of n-gram buckets.
    """
    edges = np.array([-(-(i << 32) // shards) << 32 for i in range(1, shards)], U64)

    def ask(block: pa.Table) -> pa.Table:
        tokens = read_tokens(block["text"])
        learned = np.repeat(~block["__held"].to_numpy(), np.diff(tokens.rows))
        word, own = distinct(tokens.words, learned)
        bucket, seen = distinct(ngrams(tokens, shards), np.tile(learned, 2))
        word_cuts = [0, *np.searchsorted(word, edges).tolist(), len(word)]
        cuts = np.searchsorted(bucket, np.arange(shards + 1, dtype=U64) * U64(SHARD_BUCKETS)).tolist()
        rows = []
        for shard in range(shards):
            some, part = slice(*word_cuts[shard:shard + 2]), slice(*cuts[shard:shard + 2])
            if some.start < some.stop or part.start < part.stop:
                place = (bucket[part] - U64(shard * SHARD_BUCKETS)).astype(np.uint32)
                rows.append((shard, packed(word[some]), packed(own[some]), packed(np.diff(place, prepend=np.uint32(0))), packed(seen[part])))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])]
        number = pa.array(np.full(len(rows), block["__block"][0].as_py(), np.int32))
        return pa.Table.from_arrays([number, *columns], ["__block", "shard", "word", "own", "place", "seen"])

    def answer(shard: pa.Table) -> pa.Table:
        total = np.zeros(SHARD_BUCKETS, np.int64)
        places = [np.cumsum(unpacked(p.as_py(), np.uint32)) for p in shard["place"]]
        for place, seen in zip(places, shard["seen"]):
            total[place] += unpacked(seen.as_py(), np.uint32)
        words = [unpacked(w.as_py(), U64) for w in shard["word"]]
        _, at = np.unique(np.concatenate(words), return_inverse=True)
        own = np.concatenate([unpacked(n.as_py(), np.uint32) for n in shard["own"]])
        count = np.bincount(at, own).astype(np.int64)[at]
        parts = np.split(count, np.cumsum([len(w) for w in words])[:-1])
        return pa.table({"__block": shard["__block"], "shard": shard["shard"], "words": pa.array(map(packed, parts), pa.binary()),
                         "ngrams": pa.array([packed(total[p]) for p in places], pa.binary())})

    asked = placed.groupBy("__block").applyInArrow(ask, "__block int, shard int, word binary, own binary, place binary, seen binary")
    return asked.groupBy("shard").applyInArrow(answer, "__block int, shard int, words binary, ngrams binary")


def score_language(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log-probabilities of all texts under a model learned from those not ``held_out``.

    Returns the columns of ``docs`` but ``text``, with ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score`` (the
    model), both as sums of log10 over words and one end token. A null or empty text has the end
    token only. Repeated rows are scored alike; columns with the added names are replaced. With
    nothing to learn from, every class is as likely; an empty table gives an empty result.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.select(*[docs[c] for c in docs.columns if c.lower() not in added],
                       F.coalesce(held_out, F.lit(False)).alias("__held"))
    checkpoint_dir(docs.sparkSession)
    placed = in_blocks(docs, BLOCK_BYTES)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    weights = docs.sparkSession.sparkContext.broadcast(train_classes(docs.where(~F.col("__held"))))
    of_class = word_counts(docs.where(~F.col("__held"))).groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    tokens_of, types_of = np.zeros(CLASSES), np.zeros(CLASSES)
    for number, tokens, types in of_class:
        tokens_of[number], types_of[number] = tokens, types
    total, distinct = int(tokens_of.sum()), int(types_of.sum())
    kept = [f for f in docs.schema if f.name not in ("text", "__held")]

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        tokens, known = read_tokens(texts["text"]), known.sort_by("shard")
        counts = []
        for values, name in ((tokens.words, "words"), (ngrams(tokens, shards), "ngrams")):
            _, at = np.unique(values, return_inverse=True)
            counts.append(np.concatenate([unpacked(c.as_py(), np.int64) for c in known[name]])[at])
        count, (with_word, with_class) = counts[0], counts[1].reshape(2, -1)
        found = context(tokens)
        chance = np.empty(len(count))
        for start in range(0, len(count), STEP_TOKENS):
            own = tokens.classes[start:start + STEP_TOKENS]
            chances = class_chances(weights.value, found[:, start:start + STEP_TOKENS])
            chance[start:start + STEP_TOKENS] = chances[np.arange(len(own)), own]
        inside = (count + 1.0) / (tokens_of + types_of + 1)[tokens.classes]
        # A pair that shares its bucket may seem to occur more often than its class.
        inside = (np.minimum(with_word, with_class) + PRIOR * inside) / (with_class + PRIOR)
        base = np.log10(count + 1.0) - np.log10(total + distinct + 1)
        sums = [np.add.reduceat(x, tokens.rows[:-1]) for x in (count > 0, base, np.log10(chance * inside))]
        made = {f.name: texts[f.name] for f in kept}
        return pa.table(made | {"n_tokens": np.diff(tokens.rows), "n_known": sums[0].astype(np.int64),
                                "train_tokens": np.full(texts.num_rows, total), "base_score": sums[1], "score": sums[2]})

    schema = StructType(list(kept))
    for name in added:
        schema = schema.add(name, "double" if "score" in name else "long")
    # Both uses of the placed texts share one shuffle.
    return placed.groupBy("__block").cogroup(feature_counts(placed, shards).groupBy("__block")).applyInArrow(score, schema)


def run_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh, by checksum of the id, is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_language(docs.withColumn("held_out", held_out), F.col("held_out"))
