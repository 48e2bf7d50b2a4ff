"""Removal of passages that occur more than once, by a relative Lempel-Ziv parse.

All texts serve as reference, dealt into blocks that index their phrases. A phrase is the
stretch of windows (35 words each) that share their least eight-word group, so equal passages
are cut into equal phrases wherever they stand. Every document is factored from left to right:
as long as its next phrase occurs in some other place of any block, the factor grows. Where a
factor ends, the windows of the phrase at its boundary are looked up one by one, which makes
the ends exact. Words inside factors of at least one window are duplicates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.frames import in_blocks, read_table
from quarry.llm.words import (U64, range_hashes, row_numbers, span_hashes, text_buffers,
                              window_hashes, word_spans)

SPAN = 35
GROUP = 8
#: Text of a block, which one task holds at a time.
BLOCK_BYTES = 2 << 20


class Phrases(NamedTuple):
    """First and last window of each phrase, the hash of its least group, and of all its words."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    phrase: np.ndarray


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every ``width`` neighbouring values stands, the first of equal ones.

    Ranges are put together from two shorter ones, so only a few numbers a value are held.
    """
    least, reach = np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = least[:-step], least[step:]
        least = np.where(values[right] < values[left], right, left)
        reach += step
    return least


def cut_phrases(words: np.ndarray, rows: np.ndarray, span: int) -> Phrases:
    """The phrases of several texts, from word hashes and len+1 word offsets of the texts."""
    if len(words) < span:
        return Phrases(*[np.zeros(0, int)] * 2, *[np.zeros(0, U64)] * 2)
    size = min(GROUP, span)
    groups = window_hashes(words, size)
    # The first of equal least groups, so that the choice depends on the window's words only.
    least = least_places(groups, span - size + 1)
    row = row_numbers(rows)
    whole = np.flatnonzero(row[span - 1:] == row[:len(words) - span + 1])
    new = np.ones(len(whole), bool)
    new[1:] = (np.diff(least[whole]) != 0) | (np.diff(whole) != 1) | (np.diff(row[whole]) != 0)
    first = whole[new]
    last = whole[np.append(np.flatnonzero(new)[1:], len(whole)) - 1] if len(whole) else first
    return Phrases(first, last, groups[least[first]], range_hashes(words, first, last + span))


def read_words(texts: pa.Array) -> tuple:
    """Word hashes and offsets of the texts, with their bytes and the words' places in them."""
    data, offsets = text_buffers(texts)
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(data, starts, ends), rows, data, starts, ends


def windows_of(phrases: Phrases, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All window positions of the chosen phrases, and the phrase of each."""
    sizes = (phrases.last - phrases.first + 1)[chosen]
    owner = np.repeat(np.flatnonzero(chosen), sizes)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return phrases.first[owner] + step, owner


def table_of(block: pa.ChunkedArray, **columns: np.ndarray) -> pa.Table:
    """A result table for one block; hashes become signed integers."""
    count = len(next(iter(columns.values())))
    number = block[0].as_py() if len(block) else 0
    return pa.table({"__block": np.full(count, number, np.int32)}
                    | {k: v.view(np.int64) if v.dtype == U64 else v for k, v in columns.items()})


def remove_repeats(docs: DataFrame, span: int = SPAN, keep_layout: bool = False) -> DataFrame:
    """Replace ``text`` by ``kept_text`` and count what repeated passages take away.

    A word goes if it lies in a run of ``span`` words that also starts anywhere else, in the
    same text or another; every copy goes, the first included. ``kept_text`` has the other words
    joined by single spaces; with ``keep_layout``, a text that loses nothing stays as it is.
    ``n_words`` and ``n_removed`` count words. Null and empty texts have no words. Repeated rows are
    copies of each other. Columns with the added names are replaced.
    """
    added = {"n_words", "n_removed", "kept_text"}
    placed = in_blocks(docs.select(*[docs[c] for c in docs.columns if c.lower() not in added]), BLOCK_BYTES)
    kept = [f for f in placed.schema if f.name not in ("text", "__block")]

    def index(texts: pa.Table) -> pa.Table:
        words, rows, *_ = read_words(texts["text"])
        found = cut_phrases(words, rows, span)
        phrase, first, times = np.unique(found.phrase, return_index=True, return_counts=True)
        return table_of(texts["__block"], anchor=found.anchor[first], phrase=phrase, times=times)

    def edge_windows(texts: pa.Table, marks: pa.Table) -> pa.Table:
        words, rows, *_ = read_words(texts["text"])
        found = cut_phrases(words, rows, span)
        at, owner = windows_of(found, np.isin(found.phrase, marks["phrase"].to_numpy().view(U64)))
        copied = marks["phrase"].to_numpy().view(U64)[marks["copied"].to_numpy(zero_copy_only=False)]
        hashes = window_hashes(words, span)[at] if len(at) else np.zeros(0, U64)
        times = 1 + np.isin(found.phrase, copied)[owner]
        window, code = np.unique(hashes, return_inverse=True)
        times = np.bincount(code, weights=times, minlength=len(window)).astype(np.int64)
        return table_of(texts["__block"], window=window, times=times)

    def factor(texts: pa.Table, marks: pa.Table) -> pa.Table:
        words, rows, data, starts, ends = read_words(texts["text"])
        found = cut_phrases(words, rows, span)
        mark = marks["mark"].to_numpy().view(U64)
        copied = np.isin(found.phrase, mark)
        at, _ = windows_of(found, copied)
        edge, _ = windows_of(found, ~copied)
        edge = edge[np.isin(window_hashes(words, span)[edge], mark)] if len(edge) else edge
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, np.concatenate([at, edge]), 1)
        np.add.at(change, np.concatenate([at, edge]) + span, -1)
        gone = np.cumsum(change[:-1]) > 0
        texts_kept, raw = [], data.tobytes()
        removed = np.add.reduceat(np.append(gone, False), rows[:-1]) * (np.diff(rows) > 0)
        for number, (start, end) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
            if keep_layout and not removed[number]:
                texts_kept.append(texts["text"][number].as_py())
                continue
            left = start + np.flatnonzero(~gone[start:end])
            texts_kept.append(b" ".join([raw[a:b] for a, b in zip(starts[left].tolist(), ends[left].tolist())]).decode())
        made = {f.name: texts[f.name] for f in kept}
        return pa.table(made | {"n_words": np.diff(rows), "n_removed": removed.astype(np.int64),
                                "kept_text": pa.array(texts_kept, pa.string())})

    blocks = placed.groupBy("__block")
    phrases = blocks.applyInArrow(index, "__block int, anchor long, phrase long, times long")
    anchors = (phrases.groupBy("anchor").agg(F.sum("times").alias("all"), F.min("phrase").alias("low"), F.max("phrase").alias("high"))
               .where("all > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    copied = F.sum("times").over(Window.partitionBy("phrase")) > 1  # at most one row per block
    marked = phrases.join(anchors, "anchor").select("__block", "phrase", "mixed", copied.alias("copied"))
    windows = (blocks.cogroup(marked.where("mixed").groupBy("__block"))
               .applyInArrow(edge_windows, "__block int, window long, times long"))
    repeated = windows.withColumn("all", F.sum("times").over(Window.partitionBy("window"))).where("all > 1")
    marks = (marked.where("copied").select("__block", F.col("phrase").alias("mark"))
             .unionByName(repeated.select("__block", F.col("window").alias("mark"))))
    schema = StructType(list(kept)).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return blocks.cogroup(marks.groupBy("__block")).applyInArrow(factor, schema)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the others."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (remove_repeats(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
