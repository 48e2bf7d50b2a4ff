"""Word boundaries and 64-bit word hashes of whole Arrow text columns, without a Python loop.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are polynomials over the UTF-8 bytes modulo 2**64, taken
from running sums, so a column of any mix of text lengths costs a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = U64(0xD6E8FEB86659FD93)
#: Bytes of text handled at once; a single longer text forms a block of its own.
BLOCK_BYTES = 2 << 20
PIECE_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> U64(32))) * MIX
    values = (values ^ (values >> U64(29))) * MIX
    return values ^ (values >> U64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(BASE))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = {BASE: np.ones(1, U64), BASE_INVERSE: np.ones(1, U64)}


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of a base modulo 2**64, kept between calls."""
    have = _powers[base]
    if len(have) < count:
        steps = np.full(max(count, 2 * len(have)), base, U64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=U64)
    return have[:count]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and len+1 offsets of a string column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column of about ``block_bytes`` each, at least one row long."""
    _, offsets = text_buffers(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and len+1 word offsets of the texts."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """One hash per byte range; equal byte strings have equal hashes in every process.

    Ranges are in order and don't overlap. They are hashed a piece of text at a time, so that
    the sums over its bytes stay small.
    """
    table, out, at = LOWER_VALUES if lower else BYTE_VALUES, np.empty(len(starts), U64), 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES)))
        low, high = starts[at], ends[stop - 1]
        values = table[data[low:high]]
        values *= powers(BASE, len(values))
        sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values, out=sums[1:])
        first, last = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = mix((sums[last] - sums[first]) * powers(BASE_INVERSE, len(sums))[first])
        at = stop
    return out


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts in order, and len+1 word offsets of the texts.

    ``lower`` reads A-Z as a-z. Equal words have equal hashes in every process.
    """
    data, offsets = text_buffers(column)
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(data, starts, ends, lower), rows


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, boundaries between texts ignored."""
    if len(words) < size:
        return np.zeros(0, U64)
    sums = np.zeros(len(words) + 1, U64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(BASE_INVERSE, len(words) - size + 1))


def row_numbers(rows: np.ndarray) -> np.ndarray:
    """The text each word belongs to, from the word offsets of the texts."""
    return np.repeat(np.arange(len(rows) - 1), np.diff(rows))


def repeated(values: np.ndarray) -> np.ndarray:
    """True for every value that occurs more than once."""
    order = np.argsort(values)
    ranked = values[order]
    same = np.zeros(len(values) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.empty(len(values), bool)
    out[order] = same[1:] | same[:-1]
    return out


def sums_by_row(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of a value per item over the items of each text, from len+1 item offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[rows[1:]] - total[rows[:-1]]


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each given range of words; equal ranges of equal words have equal hashes."""
    sums = np.zeros(len(words) + 1, U64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(words) + 1)[starts] + (ends - starts).astype(U64))
