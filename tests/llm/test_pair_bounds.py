"""Ranked search against scores computed document by document in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from quarry.llm import pair_bounds
from tests.llm.rows import odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    number, length = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for (doc, count), size in zip(counts, sizes):
            norm = 100 - 25 + 25 * size * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * count[t] // (1000 * count[t] + 12 * norm)) for t in terms(text) if count[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, rank + 1, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scores)[:top])]
    return out


@pytest.mark.parametrize("entries", [50, 2_000_000])
def test_search_matches_plain_scores(spark, monkeypatch, entries):
    monkeypatch.setattr(pair_bounds, "BLOCK_ENTRIES", entries)
    docs = [(i, prose(i % 90, 5 + i % 70)) for i in range(120)] + [(500, "Äpfel x_y-z9!"), (None, prose(3)), (501, None), (502, "")]
    items = [(i, prose(i % 90, 12)) for i in range(0, 90, 9)] + [(91, "river river RIVER stone"), (92, "äpfel Äpfel z9"), (93, None), (94, "unheard")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items + items[:1], "item_id int, text string")
    for top in (3, 20):
        got = [tuple(r) for r in pair_bounds.search_documents(frame, asked, top).orderBy("item_id", "rank").collect()]
        assert got == expected(docs, items, top)
    monkeypatch.setattr(pair_bounds, "QUERY_BYTES", 200)
    several = pair_bounds.search_documents(frame, asked, 20).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in several] == got


def test_search_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    asked = spark.createDataFrame([("a", "one 日本語"), (None, "river")], "item_id string, text string")
    got = pair_bounds.search_documents(docs, asked).collect()
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows, [("a", "one 日本語"), (None, "river")], 20)))
    assert pair_bounds.search_documents(docs.limit(0), asked).count() == 0
    assert pair_bounds.search_documents(docs, asked.limit(0)).count() == 0
