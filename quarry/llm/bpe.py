"""Byte-level BPE encoding and decoding with a pair occurrence index.

Texts are split into pieces by the tokenizer's pattern, and each distinct piece of a batch is
encoded once. All those pieces lie in one symbol array. An index maps the rank of every
mergeable pair to all its positions, near ranks together. They are applied in ascending order:
each piece takes its lowest rank, all pieces at once, and only the pairs next to a merge enter
the index anew.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import read_table, with_fields
from quarry.llm.words import blocks

#: The split pattern of byte-level BPE vocabularies with 50,257 entries.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space inside or at the end of a run of white space, where it need not begin a piece.
INNER_SPACE = re.compile(r" (?=\s|\Z)(?<=\s )")
VOCABULARY = "byte_bpe_50k.json"
#: A byte that no text in UTF-8 holds.
CUT = b"\xff"
#: Levels of near ranks in the index of short pieces, and the characters that these have at most.
LEVELS = 24
SHORT = 100
#: Symbols that enter the index together at first.
FIRST = 1 << 18
#: Encoded chunks kept between batches; beyond that, those that the next batch doesn't use are forgotten.
MEMORY = 250_000
#: Characters and bytes of ids that these chunks hold at most; a text without spaces is one long chunk.
MEMORY_BYTES = 64 << 20
#: Text encoded together; a single longer text is encoded alone.
BATCH_BYTES = 6 << 20


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairIndex:
    """Applies the merges of a vocabulary to many pieces at once."""

    def __init__(self, pairs: np.ndarray, made: np.ndarray, size: int):
        keys = pairs[:, 0] * size + pairs[:, 1]
        self.size, self.made = size, made
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.levels = np.searchsorted(np.geomspace(1, len(made), LEVELS), np.arange(len(made))).astype(np.uint8)
        self.single = np.arange(len(made), dtype=np.uint16 if len(made) < 1 << 16 else np.int64)  # short integers sort faster

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 where the two symbols don't merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], -1)

    def apply(self, symbols: np.ndarray, short: bool) -> np.ndarray:
        """Merge all symbols as far as the ranks go; -1 stands before, between and after the pieces.

        Merged symbols stand at the first position of their pair; -2 marks the others. Where all
        pieces are ``short``, near ranks share a level of the index, and each piece takes its lowest.
        """
        count = len(symbols)
        levels = self.levels if short else self.single
        after, before = np.arange(1, count + 1, dtype=np.int32), np.arange(-1, count - 1, dtype=np.int32)
        piece = np.cumsum(symbols < 0, dtype=np.int32)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(left: np.ndarray) -> None:
            rank = self.ranks(symbols[left], symbols[after[left]])
            left, level = left[rank >= 0], levels[rank[rank >= 0]]
            order = np.argsort(level, kind="stable")
            left, level = left[order], level[order]
            cuts = [0, *(np.flatnonzero(level[1:] != level[:-1]) + 1).tolist(), len(left)]
            for start, stop in zip(cuts, cuts[1:] if len(left) else []):
                value = int(level[start])
                if value not in places:
                    places[value] = []
                    heapq.heappush(active, value)
                places[value].append(left[start:stop])

        for start in range(0, count - 1, FIRST):
            enter(np.arange(start, min(start + FIRST, count - 1), dtype=np.int32))
        while active:
            level = heapq.heappop(active)
            left = np.sort(np.concatenate(places.pop(level)))
            left = left[np.r_[True, left[1:] != left[:-1]] & (symbols[left] >= 0)]
            rank = self.ranks(symbols[left], symbols[after[left]])
            valid = (rank >= 0) & (levels[rank] == level)
            left, rank = left[valid], rank[valid]
            if not len(left):
                continue
            if short:
                own = piece[left]
                first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                lowest = rank == np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(left)]))
                if not lowest.all():
                    places[level] = [left[~lowest]]
                    heapq.heappush(active, level)
                    left, rank = left[lowest], rank[lowest]
            first = np.r_[True, after[left[:-1]] != left[1:]]
            if not first.all():
                # Of overlapping pairs, as in "aaa", every second one is taken from the left.
                run = np.maximum.accumulate(np.where(first, np.arange(len(left)), 0))
                odd = (np.arange(len(left)) - run) % 2 == 1
                left, rank = left[~odd], rank[~odd]
            right = after[left]
            symbols[left], symbols[right] = self.made[rank], -2
            after[left] = after[right]
            before[after[left]] = left
            enter(np.concatenate([left, before[left]]))
        return symbols


class Tokenizer:
    """A byte-level BPE vocabulary read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids, to_byte = data["model"]["vocab"], byte_characters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        pairs = np.array([(ids[a], ids[b]) for a, b in merges], np.int64)
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*ids.values(), *special.values()]) + 1
        self.index = PairIndex(pairs, np.array([ids[a + b] for a, b in merges]), size)
        self.byte_ids = np.full(256, -1, np.int32)
        tokens = [b""] * size
        for token, number in ids.items():
            tokens[number] = bytes(to_byte[c] for c in token)
            if len(token) == 1:
                self.byte_ids[to_byte[token]] = number
        for token, number in special.items():
            tokens[number] = token.encode()
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.spelled = np.frombuffer(b"".join(tokens), np.uint8)
        self.special = {t: np.uint32(n).tobytes() for t, n in special.items()}
        self.stops = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = dict(self.special)
        self.held = 0  # characters and bytes in ``known``

    def marked(self, text: str) -> bytes:
        """The text in UTF-8, cut by byte 255 into chunks that encode alike alone and in place.

        A space next to a character that is not white space on either side begins a piece, so a
        text is cut there, which is much faster than the full pattern. Where other spaces or
        special tokens occur, the chunks are the pieces themselves.
        """
        if any(s in text for s in self.special):
            parts = self.stops.split(text)
            pieces = [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.split(part))]
        elif INNER_SPACE.search(text):
            pieces = self.split(text)
        else:
            return text.encode().replace(b" ", CUT + b" ")
        return CUT.join([p.encode() for p in pieces])

    def merge(self, pieces: list[str], short: bool) -> None:
        """Encode pieces together and remember their ids."""
        data = np.frombuffer("\udcff".join(["", *pieces, ""]).encode("utf-8", "surrogateescape"), np.uint8)
        ends = np.flatnonzero(data == CUT[0])
        symbols = self.byte_ids[data]
        symbols[ends] = -1
        kept = self.index.apply(symbols, short) >= 0
        stops = (4 * np.cumsum(kept)[ends]).tolist()
        packed = symbols[kept].astype("<u4").tobytes()
        self.known.update(zip(pieces, [packed[start:stop] for start, stop in zip(stops, stops[1:])]))
        self.held += len(data) + len(packed)

    def learn(self, chunks: list[str]) -> None:
        """Encode distinct new chunks together, each of their pieces once, and remember the ids."""
        plain, mixed = [], []
        for chunk in chunks:  # most chunks are a space and letters, which is one piece
            (plain if chunk[:1] == " " and chunk[1:].isalpha() else mixed).append(chunk)
        split = list(map(self.split, mixed))
        pieces = set(chain(plain, chain.from_iterable(split))).difference(self.known)
        long = [p for p in pieces if len(p) > SHORT]
        for group in (list(pieces.difference(long)), long):
            if group:
                self.merge(group, short=group is not long)
        ids = self.known.__getitem__
        whole = [b"".join(map(ids, x)) for x in split]
        self.known.update(zip(mixed, whole))
        self.held += sum(map(len, mixed)) + sum(map(len, whole))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = pc.split_pattern(pa.array([self.marked(t or "") for t in texts], pa.large_binary()), CUT)
        coded = parts.values.dictionary_encode()
        chunks = coded.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > MEMORY or self.held > MEMORY_BYTES:
            self.known = self.special | {c: self.known[c] for c in chunks if c in self.known}
            self.held = sum(len(c) + len(ids) for c, ids in self.known.items())
        new = [c for c in chunks if c not in self.known]
        if new:
            self.learn(new)
        ids = pa.array([self.known[c] for c in chunks], pa.large_binary()).take(coded.indices)
        _, places, data = ids.buffers()
        stops = np.frombuffer(places, np.int64)[parts.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[start:stop]) for start, stop in zip(stops, stops[1:])]

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids; bytes that aren't valid UTF-8 become replacement characters."""
        ids = np.frombuffer(packed or b"", "<u4")
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.spelled[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, read once in each process."""
    return Tokenizer(path)


def vocabulary_path(path: str | None = None) -> str:
    """The given tokenizer file, else the 50k byte-level one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``ids`` (binary): the token ids of ``text``, packed as little-endian unsigned 32-bit.

    ``path`` is a tokenizer file that every executor can open. Special tokens written out in a
    text get their own id. A null or empty text has no ids. Repeated rows are encoded alike, and
    a column of ``docs`` named ``ids`` is replaced.
    """
    path = vocabulary_path(path)

    def encode(texts: pa.Array) -> pa.Array:
        parts = (texts[start:end].to_pylist() for start, end in blocks(texts, BATCH_BYTES))
        return pa.array([ids for part in parts for ids in tokenizer(path).encode(part)], pa.binary())

    made = F.struct(F.arrow_udf(encode, "binary")(docs["text"]).alias("ids"))
    return with_fields(docs, made, ["ids"])


def decode_ids(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``: the text of the packed ``ids``, special tokens included; null ids give ''."""
    path = vocabulary_path(path)

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([tokenizer(path).decode(x) for x in ids.to_pylist()], pa.string())

    made = F.struct(F.arrow_udf(decode, "string")(docs["ids"]).alias("decoded"))
    return with_fields(docs, made, ["decoded"])


def run_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs).drop("text"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
