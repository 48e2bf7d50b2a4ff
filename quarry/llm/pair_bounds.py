"""Exact ranked search for many queries at once, by MaxScore with bounds for pairs of terms.

Documents are read in blocks, and each block holds lists of the documents with each query term
and what the term adds to their scores. For pairs of terms that stand together in a query, the
block also intersects the two lists and stores the highest joint value. Two terms rarely peak in
the same document, so this bound is lower than the sum of both maxima. A query leaves its weakest
pairs aside as long as their bounds together can't reach its current 20th best score: documents
found only there are skipped, and the others are dropped as soon as their bound falls short.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.frames import read_table
from quarry.llm.words import U64, blocks, row_numbers, span_hashes, text_buffers, word_spans

TOP = 20
#: Text of the queries that are searched together; more are searched in several rounds.
QUERY_BYTES = 1 << 20
#: List entries that a task gathers before it searches them.
BLOCK_ENTRIES = 2_000_000
NO_ID = (1 << 63) - 1

#: Letters (lower-cased) and digits as they are, and all bytes of other alphabets; the rest separates.
TERMS = np.full(256, 32, np.uint8)
TERMS[128:] = np.arange(128, 256)
TERMS[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = [*b"0123456789abcdefghijklmnopqrstuvwxyz"]
TERMS[65:91] = TERMS[97:123]


def read_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per term of all texts in order, and len+1 offsets of the texts."""
    data, offsets = text_buffers(texts)
    data = TERMS[data]
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(data, starts, ends), rows


def occurrences(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and count of each known term in each text; and all terms of each text."""
    hashes, rows = read_terms(texts)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[place] == hashes
    both, times = np.unique(row_numbers(rows)[hit] * len(known) + place[hit], return_counts=True)
    return both // len(known), both % len(known), times, np.diff(rows)


class Queries:
    """The terms of a round of queries. A term that a query repeats has a list of its own."""

    def __init__(self, texts: list[str | None]):
        hashes, rows = read_terms(pa.array(texts, pa.string()))
        self.known = np.unique(hashes)
        both, repeats = np.unique(np.stack([row_numbers(rows), np.searchsorted(self.known, hashes)]), axis=1, return_counts=True)
        self.lists, number = np.unique(np.stack([both[1], repeats]), axis=1, return_inverse=True)
        number = number.ravel()
        self.of_query = [number[both[0] == i] for i in range(len(texts))]

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        """Set term weights and pair up each query's lists, the weakest terms first."""
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()]
        self.weight = np.array(weight, np.int64)
        value = self.weight[self.lists[0]] * self.lists[1]
        ranked = [own[np.argsort(value[own], kind="stable")].tolist() for own in self.of_query]
        self.pairs = [[tuple(own[i:i + 2]) for i in range(0, len(own), 2)] for own in ranked]


class Block:
    """Impact lists of one block of documents, with the bounds of all pairs in the queries."""

    def __init__(self, queries: Queries, row: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((row, term))
        row, impact = row[order], impact[order]
        edges = np.searchsorted(term[order], np.arange(len(queries.known) + 1))
        self.rows, self.impacts = [], []
        for number, repeats in queries.lists.T.tolist():
            self.rows.append(row[edges[number]:edges[number + 1]])
            self.impacts.append(impact[edges[number]:edges[number + 1]] * repeats)
        self.most = [int(x.max()) if len(x) else 0 for x in self.impacts]
        self.joint = {pair: self.bound(pair) for own in queries.pairs for pair in own}

    def bound(self, pair: tuple[int, ...]) -> int:
        """The most that the lists of a pair add to one document, from their intersection."""
        single = max(self.most[i] for i in pair)
        if len(pair) == 1 or not all(len(self.rows[i]) for i in pair):
            return single
        short, long = sorted(pair, key=lambda i: len(self.rows[i]))
        both = self.added(long, self.rows[short])
        met = both > 0
        return max(single, int((both + self.impacts[short])[met].max())) if met.any() else single

    def added(self, number: int, rows: np.ndarray) -> np.ndarray:
        """What one list adds to each of the given documents."""
        own = self.rows[number]
        if not len(own):
            return np.zeros(len(rows), np.int64)
        place = np.minimum(np.searchsorted(own, rows), len(own) - 1)
        return np.where(own[place] == rows, self.impacts[number][place], 0)

    def search(self, pairs: list[tuple[int, ...]], count: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all documents that score at least ``floor`` (and above 0)."""
        reach = np.cumsum([0] + [self.joint[p] for p in pairs])
        aside = int(np.searchsorted(reach[1:], max(floor, 1)))  # pairs that can't reach it together
        scores = np.zeros(count, np.int64)
        for number in (i for pair in pairs[aside:] for i in pair):
            scores[self.rows[number]] += self.impacts[number]
        found = np.flatnonzero(scores)
        scores = scores[found]
        for left in range(aside, -1, -1):
            near = scores + reach[left] >= floor
            found, scores = found[near], scores[near]
            if left:
                scores = scores + sum(self.added(i, found) for i in pairs[left - 1])
        return found, scores


def search_round(docs: DataFrame, items: list, top: int) -> DataFrame:
    """The best documents of each partition for some queries: number of the query, doc_id, score."""
    queries = Queries([item["text"] for item in items])
    if not len(queries.known):
        return docs.sparkSession.createDataFrame([], "query int, doc_id long, score long")
    known = queries.known

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            for start, end in blocks(batch["text"]):
                _, term, _, sizes = occurrences(batch["text"][start:end], known)
                totals[:-2] += np.bincount(term, minlength=len(known))
                totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(totals)), "holding": totals})

    counted = docs.select("text").mapInArrow(count, "term long, holding long")
    totals = dict(counted.groupBy("term").agg(F.sum("holding")).collect())
    documents, length = totals.get(len(known), 0), totals.get(len(known) + 1, 0)
    queries.weigh(documents, np.array([totals.get(i, 0) for i in range(len(known))]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        held, ids = [], []

        def finish() -> None:
            if not held:
                return
            lists = Block(queries, *[np.concatenate(x) for x in zip(*held)])
            names = np.concatenate(ids)
            for number, pairs in enumerate(queries.pairs):
                scores, owners = best[number]
                found, gained = lists.search(pairs, len(names), int(scores[-1]) if len(scores) == top else 0)
                scores, owners = np.concatenate([scores, gained]), np.concatenate([owners, names[found]])
                order = np.lexsort((owners, -scores))[:top]
                best[number] = scores[order], owners[order]
            held.clear()
            ids.clear()

        for batch in batches:
            for start, end in blocks(batch["text"]):
                row, term, times, sizes = occurrences(batch["text"][start:end], known)
                norm = 75 + 25 * sizes.astype(np.int64) * documents // max(length, 1)
                impact = queries.weight[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[row]))
                held.append((row + sum(map(len, ids)), term, impact))
                ids.append(batch["doc_id"][start:end].fill_null(NO_ID).to_numpy())
                if sum(len(x[0]) for x in held) > BLOCK_ENTRIES:
                    finish()
        finish()
        sizes = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_pydict({"query": np.repeat(np.arange(len(items), dtype=np.int32), sizes),
                                          "doc_id": np.concatenate([x[1] for x in best]),
                                          "score": np.concatenate([x[0] for x in best])})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(search, "query int, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query: item_id, rank from 1, doc_id, score above 0.

    Terms are runs of letters and digits, A-Z lower-cased; every character outside ASCII counts as a
    letter. Rare terms weigh more, repeats in a long document less; terms that the query repeats count
    each time. Equal scores are ranked by doc_id, null ids last. Null texts have no terms. Repeated
    documents are ranked one by one, repeated rows of ``queries`` count once, and other columns of both
    tables are ignored. Queries are sent to the tasks in rounds of at most ``QUERY_BYTES`` of text,
    or of one query that is longer.
    """
    spark = docs.sparkSession
    asked = queries.select("item_id", "text").distinct()
    held, size, rounds = [], 0, []
    for item in asked.orderBy("item_id", "text").toLocalIterator():
        length = len((item["text"] or "").encode())
        if held and size + length > QUERY_BYTES:
            rounds.append(rank_round(docs, held, top, asked))
            held, size = [], 0
        held.append(item)
        size += length
    rounds.append(rank_round(docs, held, top, asked))
    return reduce(DataFrame.unionByName, rounds)


def rank_round(docs: DataFrame, items: list, top: int, asked: DataFrame) -> DataFrame:
    """The ranked documents of one round of queries, under the queries' own ids."""
    names = docs.sparkSession.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)],
                                              f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = (search_round(docs, items, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return (ranked.join(F.broadcast(names), "query")  # as many rows as the round has queries
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def run_benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
