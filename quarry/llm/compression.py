"""Quality rules on how well a text compresses, with counts of words, symbols and repeats.

Repetitive text compresses far better than prose, and encoded or random data hardly at all.
The ratio of compressed to plain size also falls with length, so the accepted band depends
on it. A second check over fixed chunks finds texts of which only a part is out of band. The
chunks are laid from both ends, so that every byte is checked and junk counts alike at either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import read_table, with_fields
from quarry.llm.words import (SPACE, U64, blocks, mix, repeated, row_numbers, span_hashes,
                              sums_by_row, text_buffers, window_hashes, word_spans)

LEVEL = 3
#: Accepted ratios of compressed to plain bytes for texts from so many bytes on, for prose in
#: European languages; shorter texts than the first are not judged by their ratio.
BANDS = [(128, 0.42, 1.00), (512, 0.45, 0.85), (1024, 0.44, 0.75), (2048, 0.425, 0.70),
         (4096, 0.41, 0.68), (8192, 0.395, 0.66), (16384, 0.38, 0.65), (32768, 0.37, 0.65)]
CHUNK_BYTES = 2048
CHUNK_BAND = (0.44, 0.70)
#: Part of the chunks that may be out of band, counted from the start and from the end of a text.
CHUNK_SHARE = 0.25
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "ratio": "double", "bad_chunks": "double", "in_band": "boolean"}


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text: words, their code points, symbols, repeated lines and repeated words."""
    data, offsets = text_buffers(column)
    starts, ends, rows = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    row = row_numbers(rows)
    whole = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, int)
    windows = window_hashes(words, 3)[whole]
    again = whole[repeated(mix(windows + row[whole].astype(U64)))]
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[again + step] = True

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([offsets[1:], breaks]))
    inside = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~SPACE[data], out=inside[1:])
    filled = inside[line_ends] > inside[line_starts]
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_row = np.searchsorted(offsets[1:], line_starts, side="right")
    lines = mix(span_hashes(data, line_starts, line_ends) + line_row.astype(U64))
    later = np.ones(len(lines), bool)
    later[np.unique(lines, return_index=True)[1]] = False

    characters = ~SPACE[data] & ((data & 0xC0) != 0x80)
    return {"n_words": np.diff(rows), "word_chars": sums_by_row(characters, offsets),
            "n_symbols": sums_by_row(SYMBOLS[data], offsets),
            "n_dup_lines": np.bincount(line_row[later], minlength=len(column)),
            "n_repeat_words": sums_by_row(covered, rows)}


def judge(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float | None, float, bool]:
    """Ratio of the whole text, part of its chunks out of band, and whether both are accepted."""
    size = len(text)
    if size < BANDS[0][0]:
        return None, 0.0, True
    ratio = len(compressor.compress(text)) / size
    low, high = [(low, high) for least, low, high in BANDS if size >= least][-1]
    bad = 0.0
    for first in {0, size % CHUNK_BYTES}:  # chunks that start with the text, and chunks that end with it
        chunks = [len(compressor.compress(text[i:i + CHUNK_BYTES])) / CHUNK_BYTES
                  for i in range(first, size - CHUNK_BYTES + 1, CHUNK_BYTES)]
        bad = max(bad, sum(not CHUNK_BAND[0] <= x <= CHUNK_BAND[1] for x in chunks) / max(len(chunks), 1))
    return ratio, bad, low <= ratio <= high and bad <= CHUNK_SHARE


def measure(texts: pa.Array) -> pa.Array:
    """All fields of each text, a block of texts at a time."""
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    parts = []
    for start, end in blocks(texts):
        part = texts[start:end]
        counts = text_counts(part)
        verdicts = [judge(x or b"", compressor) for x in part.cast(pa.binary()).to_pylist()]
        columns = [pa.array(counts[k], pa.int64()) for k in list(FIELDS)[:5]]
        columns += [pa.array([v[i] for v in verdicts], t)
                    for i, t in enumerate((pa.float64(), pa.float64(), pa.bool_()))]
        parts.append(pa.StructArray.from_arrays(columns, names=list(FIELDS)))
    return pa.concat_arrays(parts)


def compression_rules(docs: DataFrame, min_words: int = 50, max_repeats: int = 50) -> DataFrame:
    """Add counts, ``ratio``, ``bad_chunks``, ``in_band``, ``base_failed`` and ``kept`` by text.

    ``base_failed`` marks texts of fewer than ``min_words`` words and those in which more than
    ``max_repeats`` percent of the words stand in repeated three-word windows. ``kept`` needs
    that check passed and all ratios in band. A null text counts as empty: no words, null
    ratio, not kept. Repeated rows are judged alike; columns with the added names are replaced.
    """
    kinds = ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())
    out = with_fields(docs, F.arrow_udf(measure, kinds)(docs["text"]), list(FIELDS))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeats * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("in_band"))


def run_compression_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the compression rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return compression_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                          "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks")
