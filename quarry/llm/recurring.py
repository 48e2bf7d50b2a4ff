"""Finds hash codes that many blocks of text share, without sending the text.

Every block of documents sends its distinct codes once, packed as arrays of 32-bit numbers in
parts by the upper half of the hash. One task sums up a part and sends back to every block those
of its codes that occur often enough in all. Two hashes may share a code, so the answer can hold
too many codes but never too few: callers decide on the text itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.words import U64

SENT = "__block int, part int, codes binary, times binary"
FOUND = "__block int, part int, codes binary, totals binary"
LOW = U64(0xFFFFFFFF)


def part_count(blocks: int) -> int:
    """Parts for so many blocks: a part holds at most what 16 blocks send."""
    return 64 + blocks // 16


def codes_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part in the upper and the code in the lower 32 bits of each hash's key."""
    return ((hashes >> U64(32)) % U64(parts)) << U64(32) | (hashes & LOW)


def pack(codes: np.ndarray) -> bytes:
    """Rising 32-bit codes as their differences, first all lowest bytes, so that they compress well."""
    return np.diff(codes.astype("<u4"), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: pa.Scalar) -> np.ndarray:
    steps = np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def send_codes(block: int, hashes: np.ndarray, parts: int) -> pa.Table:
    """One row per part with the distinct codes of a block and how often each occurs, up to 255."""
    keys, times = np.unique(codes_of(hashes, parts), return_counts=True)
    part = (keys >> U64(32)).astype(np.int32)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    codes, times = keys & LOW, np.minimum(times, 255).astype(np.uint8)
    ends = np.append(starts[1:], len(keys)).tolist()
    return pa.table({"__block": np.full(len(starts), block, np.int32), "part": part[starts],
                     "codes": pa.array([pack(codes[a:b]) for a, b in zip(starts.tolist(), ends)], pa.binary()),
                     "times": pa.array([times[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary())})


def recurring(sent: DataFrame, least: int) -> DataFrame:
    """The codes of each block that occur ``least`` times (255 at most) or more in all blocks."""

    def count(rows: pa.Table) -> pa.Table:
        codes = [unpack(x) for x in rows["codes"]]
        times = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in rows["times"]])
        known, place = np.unique(np.concatenate(codes), return_inverse=True)
        totals = np.bincount(place, weights=times, minlength=len(known))[place]
        often, out, at = totals >= least, [], 0
        for own in codes:
            chosen = often[at:at + len(own)]
            out.append((pack(own[chosen]), np.minimum(totals[at:at + len(own)][chosen], LOW).astype("<u4").tobytes()))
            at += len(own)
        return pa.table({"__block": rows["__block"], "part": rows["part"],
                         "codes": pa.array([x[0] for x in out], pa.binary()),
                         "totals": pa.array([x[1] for x in out], pa.binary())})

    return sent.groupBy("part").applyInArrow(count, FOUND).where("octet_length(codes) > 0")


def read_codes(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their totals from the rows that ``recurring`` sends to one block."""
    keys = [np.zeros(0, U64)] + [unpack(codes) | U64(part.as_py() << 32)
                                 for part, codes in zip(found["part"], found["codes"])]
    totals = [np.zeros(0, "<u4")] + [np.frombuffer(x.as_buffer(), "<u4") for x in found["totals"]]
    keys, totals = np.concatenate(keys), np.concatenate(totals)
    order = np.argsort(keys)
    return keys[order], totals[order]


def look_up(hashes: np.ndarray, parts: int, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The total of each hash's code, 0 where it is not among the keys."""
    if not len(keys):
        return np.zeros(len(hashes), np.uint32)
    wanted = codes_of(hashes, parts)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, totals[place], 0)
