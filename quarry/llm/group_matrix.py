"""Exact Jaccard join on word shingles with a token-group matrix.

Similar texts are partitioned into groups of like size, and the matrix tells which group holds
which shingles. How many shingles of a text its column holds bounds the text's similarity with
every member, so only groups that reach the threshold are opened and their members compared.
A group whose members are all connected with the text already is passed over, so a large
family of near copies costs about one comparison per text.

Texts meet through cells. The shingles of a text are dealt by hash range into so many parts
that two linked texts agree on a whole part. For short texts these are somewhat more parts than
linked texts can have differences. Among the many differences of long texts several fall into
one part, so fewer parts do. Each text joins the text it shares most parts with, which gives
families. Large families are split into batches. Of two batches that share cells, the texts that
share enough of them with the other batch are also searched together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.frames import comparable, read_table, set_aside
from quarry.llm.words import (U64, blocks, mix, range_hashes, row_numbers, span_hashes, text_buffers,
                              window_hashes, word_spans)
from quarry.operators.joins import broadcast_if_small
from quarry.session import checkpoint_dir

#: Texts in a group.
GROUP = 32
#: Text in a batch of a family, and of all batches that are sent to a task together.
BATCH_BYTES, BLOCK_BYTES = 1 << 20, 2 << 20
#: Text hashes sent to all executors at most (16 bytes each); above, Spark shuffles.
BROADCAST_ROWS = 1_000_000
#: Parts that linked texts have in common at least, unless both have many empty ones.
AGREE = 3
#: Shingles in a part of a long text that counts, and the chance that linked long texts agree on too few parts.
PART_SHINGLES, MISS = 3, 1e-12
#: Batches with more cells in common are searched together as a whole.
MANY_CELLS = 64


def in_order(tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens sorted by text and then by value; small text numbers sort by radix."""
    order = np.argsort(tokens)
    small = owner.astype(np.uint16) if owner.max(initial=0) < 1 << 16 else owner
    order = order[np.argsort(small[order], kind="stable")]
    return tokens[order], owner[order]


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, as hashes, and len+1 offsets of the texts.

    A-Z count as a-z. A text of fewer words is one shingle; one without words has none.
    """
    data, offsets = text_buffers(texts)
    starts, ends, rows = word_spans(data, offsets)
    hashed, row = span_hashes(data, starts, ends, lower=True), row_numbers(rows)
    whole = np.zeros(0, int)
    if len(row) >= words:
        whole = np.flatnonzero(row[words - 1:] == row[:len(row) - words + 1])
    short = np.flatnonzero((np.diff(rows) > 0) & (np.diff(rows) < words))
    tokens, owner = in_order(np.concatenate([window_hashes(hashed, words)[whole], range_hashes(hashed, rows[short], rows[short + 1])]),
                             np.concatenate([row[whole], short]))
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return tokens[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


@lru_cache(maxsize=None)
def part_plan(size: int, percent: int) -> tuple[int, int, int]:
    """How texts of up to ``size`` shingles are cut: parts, how many may be empty, and shingles of a part that counts.

    ``AGREE`` parts more than there are differences are always enough. Differences fall into parts by
    hash, so with many of them far fewer parts leave as many untouched, but for a chance of ``MISS``.
    """
    differences = 2 * size * (100 - percent) // (100 + percent)
    spare = 2 + differences // 8
    sure = differences + AGREE + spare
    parts = np.unique(np.geomspace(1, sure, 400).astype(int))
    untouched = np.ones(len(parts))
    for share in (1.0, (percent / 100) ** 2):  # the largest and the smallest texts that are cut this way
        apart = share * differences / parts
        common = apart * percent / max(100 - percent, 1)
        filled = 1 - np.exp(-common) * (1 + common + common ** 2 / 2)  # with PART_SHINGLES or more
        untouched = np.minimum(untouched, np.exp(-apart) * filled)
    expected = parts * -np.log1p(-np.minimum(untouched, 0.999))
    fewer = np.exp(-expected) * sum(expected ** n / math.factorial(n) for n in range(AGREE))
    enough = parts[fewer <= MISS]
    return (int(enough[0]), int(enough[0]), PART_SHINGLES) if len(enough) and enough[0] < sure else (sure, spare, 1)


def cells(tokens: np.ndarray, rows: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of parts of the texts' shingles, and the text of each.

    Two texts whose similarity is at least ``percent`` have ``AGREE`` even hashes or an odd one in common. Sizes fall into levels
    so that two linked texts are at most one level apart; each text is cut for its own level
    and the next, as ``part_plan`` says. Where parts may be empty only up to a number, a text with
    more empty ones also gives the shingles of its prefix, one of which a linked text of that kind
    must share.
    """
    size = np.diff(rows)
    limits = [1]
    while limits[-1] < size.max(initial=1) or len(limits) < 3:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    limits += [max(limits[-1] + 1, limits[-1] * 100 // percent)]
    own, owner = np.searchsorted(limits, size), row_numbers(rows)
    place = np.arange(len(tokens)) - rows[owner]
    prefix = size + size * -percent // 100 + 1  # all but the part that must agree, and one more
    for level in (own, own + 1):
        parts, spare, least = np.array([part_plan(limit, percent) for limit in limits])[level].reshape(-1, 3).T
        part = ((tokens >> U64(32)) * parts[owner].astype(U64)) >> U64(32)
        first = np.ones(len(tokens), bool)
        first[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(first)
        text = owner[first]
        if len(first):
            tag = mix(part[first] + (level[text].astype(U64) << U64(40)))
            counts = np.diff(first, append=len(tokens)) >= least[text]
            yield mix(np.add.reduceat(tokens, first) + tag)[counts] & ~U64(1), text[counts]
        sparse = parts - np.bincount(text, minlength=len(size)) > spare
        chosen = sparse[owner] & (place < prefix[owner])
        yield mix(tokens[chosen] + mix(level[owner[chosen]].astype(U64) + U64(1 << 32))) | U64(1), owner[chosen]


def shared_cells(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Texts that share a cell, as (cell, key, pivot); the pivot is the text with the least key in it.

    The running minimum needs no more memory for a cell that many texts share.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["key"].to_numpy()
            for start, end in blocks(batch["text"]):
                for cell, text in cells(*shingle_sets(batch["text"][start:end], words), percent):
                    yield pa.RecordBatch.from_pydict({"cell": cell.view(np.int64), "key": key[start:end][text]})

    pivot = F.first("key").over(Window.partitionBy("cell").orderBy("key"))
    return (texts.mapInArrow(emit, "cell long, key long").withColumn("pivot", pivot).where("key != pivot"))


def group_links(tokens: np.ndarray, rows: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts connected by similarity, found through a token-group matrix."""
    size, owner = np.diff(rows), row_numbers(rows)
    order = np.argsort(size, kind="stable")
    number = np.empty(len(size), int)
    number[order] = np.arange(len(size)) // GROUP
    least, groups = size[order[::GROUP]], -(-len(size) // GROUP)
    known, token = np.unique(tokens, return_inverse=True)
    matrix = np.unique(token * groups + number[owner])  # the filled fields, row by row
    held, starts = matrix % groups, np.searchsorted(matrix, np.arange(len(known) + 1) * groups)
    inside, label, links = np.zeros(len(known), bool), np.arange(len(size)), []
    for text in range(len(size)):
        own = token[rows[text]:rows[text + 1]]
        width = starts[own + 1] - starts[own]
        fields = np.repeat(starts[own] - np.cumsum(width) + width, width) + np.arange(width.sum())
        overlap = np.bincount(held[fields], minlength=groups)
        inside[own] = True
        for group in np.flatnonzero((100 + percent) * overlap >= percent * (size[text] + least)).tolist():
            for other in order[group * GROUP:(group + 1) * GROUP].tolist():
                if label[other] == label[text]:
                    continue
                both = np.count_nonzero(inside[token[rows[other]:rows[other + 1]]])
                if both and 100 * both >= percent * (size[text] + size[other] - both):
                    links.append((text, other))
                    label[label == label[other]] = label[text]
        inside[own] = False
    return links


def batch_links(placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) within every batch, from rows (block, batch, key, text)."""
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("batch")
        tokens, rows = shingle_sets(table["text"], words)
        key, batch = table["key"].to_numpy(), table["batch"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(batch)) + 1).tolist(), len(batch)]
        found = [np.zeros((0, 2), int)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            links = group_links(tokens[rows[start]:rows[end]], rows[start:end + 1] - rows[start], percent)
            found.append(start + np.array(links, int).reshape(-1, 2))
        ends = key[np.concatenate(found)]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return placed.groupBy("block").applyInArrow(search, "a long, b long")


def met_elsewhere(shared: DataFrame, members: DataFrame) -> DataFrame:
    """Texts to be searched together with texts of another batch, as (key, batch) with a new batch for each two.

    A text is sent if it shares as many cells with the other batch as with a linked text. Batches
    with many cells in common are mostly copies of each other and are sent whole, which is cheaper
    than to count.
    """
    of_key, of_pivot = (members.select(F.col("key").alias(k), F.col("batch").alias(f"of_{k}")) for k in ("key", "pivot"))
    placed = shared.join(of_key, "key").join(of_pivot, "pivot").checkpoint()
    across = placed.where("of_key != of_pivot").select("cell", F.explode(F.array("of_key", "of_pivot")).alias("batch")).distinct()
    common = F.count("*").over(Window.partitionBy("batch", "other"))
    pairs = (across.join(across.withColumnRenamed("batch", "other"), "cell").where("batch < other")
             .withColumn("common", common))
    pairs = pairs.select("cell", F.explode(F.array("batch", "other")).alias("batch"),
                         F.xxhash64("batch", "other").alias("together"), "common")
    whole = pairs.where(F.col("common") > MANY_CELLS).select("batch", "together").distinct()
    holders = placed.select("cell", F.explode(F.array(F.struct("key", F.col("of_key").alias("batch")),
                                                      F.struct(F.col("pivot").alias("key"), F.col("of_pivot").alias("batch")))).alias("of"))
    agreed = F.sum(F.when(F.col("cell").bitwiseAND(F.lit(1)) == 1, AGREE).otherwise(1))
    some = (holders.select("cell", "of.*").distinct().join(pairs.where(F.col("common") <= MANY_CELLS), ["cell", "batch"])
            .groupBy("key", "together").agg(agreed.alias("agreed")).where(F.col("agreed") >= AGREE))
    return (members.join(whole, "batch").select("key", F.col("together").alias("batch"))
            .unionByName(some.select("key", F.col("together").alias("batch"))))


def similar_texts(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Classes of linked texts, as (key, component), from rows (key, text) with equal keys for equal texts."""
    shared = shared_cells(texts, words, percent).checkpoint()
    keys = shared.select("key").union(shared.select("pivot")).distinct()
    met = (texts.join(broadcast_if_small(keys, BROADCAST_ROWS), "key", "left_semi")
           .groupBy("key").agg(F.min("text").alias("text")).checkpoint())

    votes = shared.groupBy("key", "pivot").count()
    leaders = votes.groupBy("key").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("b"))
    family = F.coalesce("component", "key").alias("family")
    members = (met.select("key", F.octet_length("text").alias("bytes"))
               .join(components(leaders.withColumnRenamed("key", "a")), "key", "left").select("key", "bytes", family))
    slots = members.groupBy("family").agg(F.ceil(F.sum("bytes") / BATCH_BYTES).alias("slots"))
    batch = F.xxhash64("family", F.pmod(F.xxhash64("key"), F.greatest("slots", F.lit(1))))
    members = members.join(slots, "family").select("key", batch.alias("batch"), "bytes").checkpoint()

    placed = (members.select("key", "batch").unionByName(met_elsewhere(shared, members))
              .join(members.select("key", "bytes"), "key").checkpoint())
    blocks_needed = 1 + (placed.agg(F.sum("bytes")).first()[0] or 0) // BLOCK_BYTES
    block = F.pmod("batch", F.lit(blocks_needed)).alias("block")
    return components(batch_links(placed.join(met, "key").select(block, "batch", "key", "text"), words, percent))


def with_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Add ``n_shingles`` and ``component`` (long), equal for all documents connected by links, by ``text``.

    Two documents link when their sets of distinct ``words``-word shingles (A-Z as a-z) have a
    Jaccard similarity of at least ``percent`` hundredths. A shorter text is one shingle. A null or
    wordless text has no shingles, a null component and no links. Repeated rows are in one
    component. Columns with the added names are replaced; an empty table gives an empty result.
    Texts are told apart by a 64-bit hash.
    """
    checkpoint_dir(docs.sparkSession)

    def count(texts: pa.Array) -> pa.Array:
        sizes = [np.diff(shingle_sets(texts[start:end], words)[1]) for start, end in blocks(texts)]
        return pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)]), pa.int64())

    key = F.xxhash64("text")
    texts = docs.where(F.col("text").isNotNull()).select(key.alias("key"), "text")
    classes = similar_texts(texts, words, percent).withColumnsRenamed({"key": "__key", "component": "__class"})
    added = {"n_shingles", "component"}
    kept = docs.select(*[docs[c] for c in docs.columns if c.lower() not in added])
    number: Column = F.arrow_udf(count, "long")("text")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("__class", "__key"))
    return (kept.withColumn("__key", key).withColumn("n_shingles", number).join(classes, "__key", "left")
            .withColumn("component", component).drop("__key", "__class"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of connected ones, the row that sorts first stays.

    Rows sort by ``doc_id`` and then by their other columns. Wordless documents all stay, but for
    repetitions of the same row.
    """
    plain, own = set_aside(docs, "doc_id", "text")
    found = with_near_copies(plain, words, percent)
    values = comparable(found.select(*plain.columns))
    alone = F.when(F.col("component").isNull(), F.xxhash64(*values))
    least = F.min_by(F.struct(*plain.columns), F.struct("doc_id", *values))
    rows = found.groupBy("component", alone.alias("alone")).agg(least.alias("row"))
    return rows.select("row.*").select(*own)


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its number of three-word shingles and the smallest id among its near copies."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_near_copies(docs, words=3, percent=90).drop("text").checkpoint()
    least = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return (found.join(least, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")))
