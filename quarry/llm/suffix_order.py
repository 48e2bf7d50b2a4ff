"""Removal of byte strings that occur earlier in the corpus, by deep-shallow suffix sorting.

A window is a string of 100 bytes in one text. Equal windows are found by sorting the suffixes
that begin with them: first by their leading bytes, eight at a time as one character of a
multikey quicksort, and then, where long common prefixes are left, by blind tries. A blind trie
compares the members of a group with one of them only and keeps the place and the byte where each
branches off; those that branch off alike form the next smaller trie.

Suffixes that can be equal must meet in one task. Every window therefore belongs to its anchor,
the 40 bytes in it with the least hash, and a stretch of windows with one anchor travels as one
fragment of text. Anchors that occur once are found by their hash codes beforehand; their text
is never sent. An anchor that stands in very many places, such as a common line, would fill
a task with fragments that differ around it. Its windows are looked up one by one, and only those
that occur again are sent, under a key of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.frames import read_table
from quarry.llm.recurring import SENT, look_up, part_count, read_codes, recurring, send_codes
from quarry.llm.words import BASE, BYTE_VALUES, U64, mix, sums_by_row, text_buffers

WINDOW = 100
ANCHOR = 40
#: Bytes that the quicksort looks at before blind tries take over.
SHALLOW = 32
BLOCK_BYTES = 4 << 20
#: From so many places on, an anchor's windows are sent one by one.
COMMON = 2000
NO_ID = (1 << 63) - 1
PLACE = "__id long, __digest long, start long"


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on: a polynomial, put together from halves."""
    whole, have, part, left = BYTE_VALUES[data], 1, None, 0
    while True:
        if size & have:  # strings of this length belong to the sum
            if part is None:
                part = whole
            else:
                places = max(len(part) - have, 0)
                part = part[:places] * U64(pow(BASE, have, 1 << 64)) + whole[left:left + places]
            left += have
        if 2 * have > size:
            return mix(part)
        places = max(len(whole) - have, 0)
        whole, have = whole[:places] * U64(pow(BASE, have, 1 << 64)) + whole[have:], 2 * have


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of ``size`` values from each place on."""
    have = 1
    while have < size and len(values):
        step = min(have, size - have)
        values, have = np.minimum(values[:max(len(values) - step, 0)], values[step:]), have + step
    return values


class Stretches:
    """All windows of a block's texts, cut into stretches with the same anchor."""

    def __init__(self, texts: pa.Table, window: int):
        self.data, self.offsets = text_buffers(texts["text"])
        anchor = min(ANCHOR, window)
        hashes = string_hashes(self.data, anchor)
        # The upper half decides, then the place: equal windows choose alike.
        ranked = hashes & U64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=U64)
        least = (sliding_least(ranked, window - anchor + 1) & U64(0xFFFFFFFF)).astype(np.int64)
        row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(self.offsets))
        inside = row[window - 1:] == row[:len(least)] if len(least) else np.zeros(0, bool)
        at = np.flatnonzero(inside)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(least[at]) != 0) | (np.diff(row[at]) != 0)
        self.first = at[new]
        self.last = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] if len(at) else at
        self.row = row[self.first]
        self.anchors = hashes[least[self.first]]

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """The places of all windows in the chosen stretches."""
        sizes = (self.last - self.first + 1)[chosen]
        return np.repeat(self.first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def runs(at: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of consecutive places within one text."""
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(row) != 0)
    starts = np.flatnonzero(new)
    return at[starts], at[np.append(starts[1:], len(at)) - 1] if len(at) else at


def characters(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each given place on as one number that sorts like them."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[at].astype(U64)


def regroup(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the members of each group by further keys; returns the order and the new groups."""
    order = np.lexsort((*keys[::-1], group))
    new = np.zeros(len(order), bool)
    for key in (group, *keys):
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.cumsum(new)


def crowded(group: np.ndarray) -> np.ndarray:
    """True for members of groups (in order) that have more than one."""
    same = np.zeros(len(group) + 1, bool)
    same[1:-1] = group[1:] == group[:-1]
    return same[1:] | same[:-1]


def common_prefix(data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int, limit: int) -> np.ndarray:
    """Length of the common prefix of two suffixes each, from ``depth`` on and up to ``limit``."""
    length, open_ = np.full(len(left), depth), np.arange(len(left))
    for at in range(depth, limit, 8):
        differ = characters(data, left[open_] + at) ^ characters(data, right[open_] + at)
        bits = np.full(len(open_), 64)
        found = differ > 0
        # Exponent of the highest bit set, from a float of the upper or the lower half.
        high = differ[found] >> U64(32)
        half = np.where(high > 0, high, differ[found] & U64(0xFFFFFFFF)).astype(np.float64)
        bits[found] = np.where(high > 0, 32, 64) - np.frexp(half)[1]
        length[open_] = at + bits // 8
        open_ = open_[~found]
    return np.minimum(length, limit)


def earliest(fragments: list[bytes], *place: np.ndarray) -> np.ndarray:
    """The first of equal fragments by their places, for each distinct one."""
    seen: dict[bytes, int] = {}
    for i in np.lexsort(place[::-1]).tolist():
        seen.setdefault(fragments[i], i)
    return np.fromiter(seen.values(), np.int64, len(seen))


def equal_strings(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``size`` bytes: their numbers, and for each the number of one that is equal.

    ``data`` needs eight more bytes behind the last string.
    """
    order, name = np.arange(len(at)), np.zeros(len(at), np.int64)
    done = []
    for depth in range(0, min(SHALLOW, size - 7), 8):  # multikey quicksort
        moved, name = regroup(name, characters(data, at[order] + depth))
        order = order[moved]
        more = crowded(name)
        done.append(order[~more])
        order, name = order[more], name[more]
    depth = min(SHALLOW, size // 8 * 8)
    equal = []
    while len(order):  # one level of all blind tries at a time
        first = np.flatnonzero(np.diff(name, prepend=-1))
        sizes = np.diff(np.append(first, len(name)))
        own, leader = at[order], np.repeat(at[order[first]], sizes)
        branch = common_prefix(data, own, leader, depth, size)
        same = branch == size
        equal.append((order[same], np.repeat(order[first], sizes)[same]))
        letter = data[own + branch]
        # Smaller suffixes branch off the leader's path ever deeper, larger ones ever higher.
        side = np.where(letter < data[leader + branch], branch, 2 * size - branch)
        order, name, side, letter = order[~same], name[~same], side[~same], letter[~same]
        moved, name = regroup(name, side, letter)
        order = order[moved]
    single = np.concatenate(done) if done else np.zeros(0, np.int64)
    members = np.concatenate([single, *[x[0] for x in equal]])
    return members, np.concatenate([single, *[x[1] for x in equal]])


def remove_earlier_strings(docs: DataFrame, size: int = WINDOW, common: int = COMMON) -> DataFrame:
    """Cut out of each text every byte covered by ``size`` bytes that also start earlier.

    Earlier means a smaller ``doc_id`` (null ids come last) or an earlier start in the same text; the
    first occurrence stays. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept_bytes`` (binary, as a cut may split a character). Null texts are empty. Rows with the same id
    are ordered by a hash of their texts; rows that repeat both get the same result. Columns with the
    added names are replaced, and those named ``__block``, ``__id`` or ``__digest`` must not exist.
    """
    added = {"n_bytes", "n_removed", "n_spans", "kept_bytes"}
    own = docs.select(*[docs[c] for c in docs.columns if c.lower() not in added])
    total = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + total // BLOCK_BYTES
    parts = part_count(count)
    block_of = F.pmod(F.xxhash64("__id", "__digest"), F.lit(count)).cast("int")
    placed = (own.withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
              .withColumn("__digest", F.coalesce(F.xxhash64("text"), F.lit(0)))
              .withColumn("__block", block_of))
    kept = [f for f in placed.schema if f.name not in ("__block", "__id", "__digest")]

    def send_anchors(texts: pa.Table) -> pa.Table:
        return send_codes(texts["__block"][0].as_py(), Stretches(texts, size).anchors, parts)

    def send_windows(texts: pa.Table, found: pa.Table) -> pa.Table:
        cut = Stretches(texts, size)
        often = look_up(cut.anchors, parts, *read_codes(found)) >= common
        return send_codes(texts["__block"][0].as_py(), string_hashes(cut.data, size)[cut.windows(often)], parts)

    def shared(cut: Stretches, found: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches whose anchor occurs again, and the single windows under common anchors that do."""
        stage = found["stage"].to_numpy()
        totals = look_up(cut.anchors, parts, *read_codes(found.filter(pa.array(stage == 0))))
        at = cut.windows(totals >= common)
        hashes = string_hashes(cut.data, size)[at] if len(at) else np.zeros(0, U64)
        again = look_up(hashes, parts, *read_codes(found.filter(pa.array(stage == 1)))) > 0
        return (totals > 0) & (totals < common), at[again], hashes[again]

    def send_fragments(texts: pa.Table, found: pa.Table) -> pa.Table:
        """Distinct stretches of text whose anchor occurs again, with their earliest place in the block."""
        cut = Stretches(texts, size)
        usual, again, hashes = shared(cut, found)
        first, last = np.concatenate([cut.first[usual], again]), np.concatenate([cut.last[usual], again])
        key = np.concatenate([cut.anchors[usual], hashes])
        row = np.searchsorted(cut.offsets, first, side="right") - 1
        ids, digests = texts["__id"].to_numpy()[row], texts["__digest"].to_numpy()[row]
        start = first - cut.offsets[row]
        raw = cut.data.tobytes()
        pieces = [raw[a:b] for a, b in zip(first.tolist(), (last + size).tolist())]
        chosen = earliest(pieces, ids, digests, start)
        return pa.table({"part": (mix(key[chosen]) % U64(4 * count)).astype(np.int32), "__id": ids[chosen], "__digest": digests[chosen],
                         "start": start[chosen], "fragment": pa.array([pieces[i] for i in chosen], pa.binary())})

    def keep_first(rows: pa.Table) -> pa.Table:
        """Runs of windows whose string starts nowhere earlier."""
        places = [rows[c].to_numpy() for c in ("__id", "__digest", "start")]
        rows = rows.take(earliest(rows["fragment"].to_pylist(), *places))
        data, offsets = text_buffers(rows["fragment"])
        data = np.append(data, np.zeros(8 + size % 8, np.uint8))
        sizes = np.diff(offsets) - size + 1
        owner = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        member, name = equal_strings(data, offsets[owner] + step, size)
        ids, digests = (rows[c].to_numpy()[owner] for c in ("__id", "__digest"))
        start = rows["start"].to_numpy()[owner] + step
        order = np.lexsort((start[member], digests[member], ids[member], name))
        first = np.ones(len(order), bool)
        first[1:] = np.diff(name[order]) != 0
        left = np.sort(member[order[first]])
        begin, end = runs(left, owner[left])
        return pa.table({"__id": ids[begin], "__digest": digests[begin], "start": start[begin], "end": start[end]})

    def cut_texts(texts: pa.Table, found: pa.Table) -> pa.Table:
        cut = Stretches(texts, size)
        usual, again, _ = shared(cut, found)
        copied = np.zeros(len(cut.data) + 1, bool)
        copied[cut.windows(usual)] = True
        copied[again] = True
        rows: dict[tuple, list] = {}
        for number, name in enumerate(zip(texts["__id"].to_pylist(), texts["__digest"].to_pylist())):
            rows.setdefault(name, []).append(int(cut.offsets[number]))
        firsts = found.filter(pa.array(found["stage"].to_numpy() == 2))
        for *name, start, end in zip(*[firsts[c].to_pylist() for c in ("__id", "__digest", "start", "end")]):
            for offset in rows[tuple(name)]:
                copied[offset + start:offset + end + 1] = False
        at = np.flatnonzero(copied)
        change = np.zeros(len(copied) + size, np.int32)
        change[at] += 1
        change[at + size] -= 1
        gone = np.cumsum(change)[:len(cut.data)] > 0
        edge = np.zeros(len(gone) + 1, bool)
        edge[cut.offsets] = True
        edge[1:] |= ~gone
        begins = gone & edge[:-1]
        bounds = list(zip(cut.offsets[:-1].tolist(), cut.offsets[1:].tolist()))
        left = [cut.data[a:b][~gone[a:b]].tobytes() for a, b in bounds]
        sums = {"n_removed": sums_by_row(gone, cut.offsets), "n_spans": sums_by_row(begins, cut.offsets)}
        return pa.table({f.name: texts[f.name] for f in kept} | {"n_bytes": np.diff(cut.offsets)} | sums
                        | {"kept_bytes": pa.array(left, pa.binary())})

    blocks = placed.groupBy("__block")
    anchors = recurring(blocks.applyInArrow(send_anchors, SENT), 2).withColumn("stage", F.lit(0))
    windows = (recurring(blocks.cogroup(anchors.groupBy("__block")).applyInArrow(send_windows, SENT), 2)
               .withColumn("stage", F.lit(1)))
    codes = anchors.unionByName(windows)
    fragments = blocks.cogroup(codes.groupBy("__block")).applyInArrow(send_fragments, f"part int, {PLACE}, fragment binary")
    firsts = (fragments.groupBy("part").applyInArrow(keep_first, f"{PLACE}, end long")
              .withColumn("__block", block_of).withColumn("stage", F.lit(2)))
    notes = codes.unionByName(firsts, allowMissingColumns=True)
    schema = StructType(list(kept)).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_bytes", "binary")
    return blocks.cogroup(notes.groupBy("__block")).applyInArrow(cut_texts, schema)


def run_first_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and removed runs of every document, and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (remove_earlier_strings(docs)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")))
