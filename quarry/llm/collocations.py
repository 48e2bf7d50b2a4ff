"""Frequent phrases whose words belong together, from a weighted de Bruijn graph per language.

Nodes are runs of words, and an edge is the longest phrase (five words) that starts at a place
in a text; it leads from its first words to its last ones. Near the end of a piece fewer words
follow, and what is left there is kept as a correction. A shorter phrase occurs as often as all
edges that begin with it, plus its corrections, so only the longest phrases are ever counted in
the texts. A node whose whole flow runs through one edge is part of an unbranched path and gives
way to the longer phrase.

Most phrases are rare. Words and word pairs that can't reach the least count are found first by
their hash codes; no frequent phrase runs across them, so they end a piece. Each block of texts
builds a graph of its own and sends the flow of its nodes under 64-bit hashes. The flows of all
blocks are added up, and one block writes out the words of each frequent node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.frames import read_table
from quarry.llm.recurring import SENT, look_up, part_count, read_codes, recurring, send_codes
from quarry.llm.words import BASE, U64, mix, row_numbers, span_hashes, text_buffers, word_spans
from quarry.operators.joins import broadcast_if_small
from quarry.session import checkpoint_dir

LONGEST = 5
LEAST_COUNT = 100
BLOCK_BYTES = 12 << 20

#: Bytes that end a piece, and all bytes with those turned into spaces and A-Z into a-z.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?\n\v\f\r"]] = True
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[ENDS] = 32

NAMED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("times", pa.int64())])


class Words:
    """Hashes of all words of a block, with their language and whether the next word follows on."""

    def __init__(self, texts: pa.Table):
        data, offsets = text_buffers(texts["text"])
        ended = np.zeros(len(data) + 1, np.int32)
        np.cumsum(ENDS[data], out=ended[1:])
        self.data = PLAIN[data]
        self.starts, self.ends, rows = word_spans(self.data, offsets)
        self.langs = texts["lang"].combine_chunks().dictionary_encode()
        row = row_numbers(rows)
        self.lang = self.langs.indices.to_numpy()[row]
        names = self.langs.dictionary
        seeds, place = np.zeros(len(names), U64), text_buffers(names)
        full = np.flatnonzero(np.diff(place[1]))
        seeds[full] = span_hashes(place[0], place[1][:-1][full], place[1][1:][full])
        self.hashes = mix(span_hashes(self.data, self.starts, self.ends) * U64(BASE) + seeds[self.lang])
        self.follows = np.zeros(len(row), bool)
        self.follows[:-1] = (row[1:] == row[:-1]) & (ended[self.starts[1:]] == ended[self.starts[:-1]])

    def pairs(self) -> np.ndarray:
        """A hash of each word with the next one; it means nothing where none follows."""
        return mix(self.hashes * U64(BASE) + np.roll(self.hashes, -1))


class Graph:
    """The edges of one block: the distinct longest phrases of frequent words that begin anywhere."""

    def __init__(self, words: Words, parts: int, found: pa.Table):
        keys = read_codes(found)
        often = look_up(words.hashes, parts, *keys) > 0
        paired = words.follows & (look_up(words.pairs(), parts, *keys) > 0)
        size, gram, going = often.astype(np.int64), words.hashes, often
        for step in range(1, LONGEST):
            going = going & np.append(paired[step - 1:], np.zeros(step - 1, bool))[:len(going)]
            gram = np.where(going, mix(gram * U64(BASE) + np.roll(words.hashes, -step)), gram)
            size += going
        at = np.flatnonzero(often)
        _, first, self.times = np.unique(gram[at], return_index=True, return_counts=True)
        self.at, self.size, self.words = at[first], size[at[first]], words.hashes

    def nodes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the hashes of all nodes, a place of each, and the flow of all edges that begin there."""
        gram = self.words[self.at]
        for length in range(1, LONGEST + 1):
            through = self.size >= length
            if length > 1:
                gram = np.where(through, mix(gram * U64(BASE) + self.words[np.minimum(self.at + length - 1, len(self.words) - 1)]), gram)
            hashes, first, node = np.unique(gram[through], return_index=True, return_inverse=True)
            flow = np.bincount(node, weights=self.times[through], minlength=len(hashes)).astype(np.int64)
            yield length, hashes, self.at[through][first], flow


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of one to five words that occur ``least`` times or more: lang, phrase, size, times.

    One more row per language, with an empty phrase of size 0, counts all its words.
    """
    ids = [F.col("doc_id").cast("string").alias("id")] if "doc_id" in docs.columns else []
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", *ids)
    spread = [*texts.columns, F.spark_partition_id()]  # copies of a text go to different blocks
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + total // BLOCK_BYTES
    parts = part_count(count)
    placed = texts.withColumn("__block", F.pmod(F.xxhash64(*spread), F.lit(count)).cast("int")).select("__block", "lang", "text")

    def send(block: pa.Table) -> pa.Table:
        words = Words(block)
        return send_codes(block["__block"][0].as_py(), np.concatenate([words.hashes, words.pairs()[words.follows]]), parts)

    def send_flows(block: pa.Table, found: pa.Table) -> pa.Table:
        nodes = list(Graph(Words(block), parts, found).nodes())
        hashes, flows = np.concatenate([n[1] for n in nodes]), np.concatenate([n[3] for n in nodes])
        part = (hashes >> U64(32)) % U64(parts)
        order = np.argsort(part)
        edges = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
        packed = [(hashes[order[a:b]].tobytes(), flows[order[a:b]].tobytes()) for a, b in zip(edges, edges[1:])]
        return pa.table({"__block": np.full(parts, block["__block"][0].as_py(), np.int32), "part": np.arange(parts, dtype=np.int32),
                         "nodes": pa.array([x[0] for x in packed], pa.binary()), "flows": pa.array([x[1] for x in packed], pa.binary())})

    def add_flows(rows: pa.Table) -> pa.Table:
        """Frequent nodes with their flow in all blocks; one of the blocks is to name each."""
        sizes = [len(x.as_buffer()) // 8 for x in rows["nodes"]]
        hashes = np.concatenate([np.frombuffer(x.as_buffer(), U64) for x in rows["nodes"]])
        flows = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in rows["flows"]])
        known, first, node = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.zeros(len(known), np.int64)
        np.add.at(total, node, flows)
        often = total >= least
        return pa.table({"__block": np.repeat(rows["__block"].to_numpy(), sizes)[first[often]],
                         "node": known[often].view(np.int64), "times": total[often]})

    def name_nodes(block: pa.Table, found: pa.Table) -> pa.Table:
        """The phrases of the nodes that this block is to name, and its number of words per language."""
        words = Words(block)
        is_code = found["node"].is_null().to_numpy()
        wanted = found.filter(pa.array(~is_code))
        wanted = dict(zip(wanted["node"].to_numpy().view(U64).tolist(), wanted["times"].to_pylist()))
        raw, langs = words.data.tobytes(), words.langs.dictionary.to_pylist()
        out = [(lang, "", 0, int(n)) for lang, n in zip(langs, np.bincount(words.lang, minlength=len(langs)))]
        for length, hashes, at, _ in Graph(words, parts, found.filter(pa.array(is_code))).nodes():
            chosen = np.flatnonzero(np.isin(hashes, np.fromiter(wanted, U64, len(wanted))))
            for i in chosen.tolist():
                phrase = raw[words.starts[at[i]]:words.ends[at[i] + length - 1]]
                out.append((langs[words.lang[at[i]]], b" ".join(phrase.split()).decode(), length, wanted[int(hashes[i])]))
        return pa.Table.from_pylist([dict(zip(("lang", "phrase", "size", "times"), row)) for row in out], NAMED)

    blocks = placed.groupBy("__block")
    codes = recurring(blocks.applyInArrow(send, SENT), least)
    flows = blocks.cogroup(codes.groupBy("__block")).applyInArrow(send_flows, "__block int, part int, nodes binary, flows binary")
    nodes = flows.groupBy("part").applyInArrow(add_flows, "__block int, node long, times long")
    notes = codes.unionByName(nodes, allowMissingColumns=True)
    named = blocks.cogroup(notes.groupBy("__block")).applyInArrow(name_nodes, "lang string, phrase string, size int, times long")
    return named.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times"))


def first_words(count) -> F.Column:
    return F.array_join(F.slice("words", F.lit(1), count), " ")


def last_words(count) -> F.Column:
    return F.array_join(F.slice("words", F.col("size") - count + 1, count), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more than by chance.

    A phrase has two to five words (runs without spaces or tabs, A-Z lower-cased) of one piece;
    pieces end at ``. , ; : ! ?`` and line ends. ``a`` counts it, ``l`` and ``r`` count its two parts
    at the cut with the lowest ``score``, floor(1000 * a * n / (l * r)), and ``n`` counts all words of
    the language. A phrase that always stands inside one longer phrase is left out. Null texts have no
    words, a null ``lang`` reads ``und``, repeated rows count each time, and other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    counts = phrase_counts(docs, least).checkpoint()
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    shorter = F.explode(F.array(first_words(F.col("size") - 1), last_words(F.col("size") - 1)))
    flows = (phrases.where("size > 2").select("lang", shorter.alias("phrase"), "times")
             .groupBy("lang", "phrase").agg(F.max("times").alias("through")))
    kept = (phrases.join(flows, ["lang", "phrase"], "left").where("through is null or through < times")
            .select("lang", "phrase", "words", "size", F.col("times").alias("a"),
                    F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")))
    parts = counts.where("size between 1 and 4")
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r"))
    totals = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), exact["l"] * exact["r"])
    cuts = (kept.withColumn("left", first_words(F.col("cut"))).withColumn("right", last_words(F.col("size") - F.col("cut")))
            .join(left, ["lang", "left"]).join(right, ["lang", "right"])
            .join(broadcast_if_small(totals, 10_000), "lang").withColumn("score", score))
    lowest = F.min(F.struct("score", "cut", "l", "r", "n")).alias("low")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "low.l", "low.r", "low.n", "low.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of every language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
