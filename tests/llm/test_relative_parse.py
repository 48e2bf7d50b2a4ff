"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np

from quarry.llm import relative_parse
from tests.llm.rows import documents, odd_documents, prose


def brute_force(texts: list[str | None], span: int) -> list[str]:
    """Kept words of each text, from counts of all word windows."""
    split = [(t or "").split() for t in texts]
    count = Counter(tuple(w[i:i + span]) for w in split for i in range(len(w) - span + 1))
    kept = []
    for words in split:
        gone = {i + k for i in range(len(words) - span + 1) if count[tuple(words[i:i + span])] > 1 for k in range(span)}
        kept.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    return kept


def check(docs, span: int) -> None:
    texts = [r["text"] for r in docs.collect()]
    want = Counter(zip(brute_force(texts, span), [len((t or "").split()) for t in texts]))
    rows = relative_parse.remove_repeats(docs, span).collect()
    assert Counter((r["kept_text"], r["n_words"]) for r in rows) == want
    assert all(r["n_removed"] == r["n_words"] - len(r["kept_text"].split()) for r in rows)


def test_phrases_are_cut_in_little_memory():
    words = np.random.default_rng(2).integers(1 << 63, size=300_000, dtype=np.uint64)
    tracemalloc.start()
    found = relative_parse.cut_phrases(words, np.array([0, len(words)]), relative_parse.SPAN)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.last[-1] == len(words) - relative_parse.SPAN and peak < 16 * words.nbytes  # a copy of every window takes 28 times the words
    values = words[:500] % np.uint64(9)
    for width in (1, 2, 3, 28):
        want = [i + int(values[i:i + width].argmin()) for i in range(len(values) - width + 1)]
        assert relative_parse.least_places(values, width).tolist() == want


def test_passages_across_and_within_texts(spark, monkeypatch):
    monkeypatch.setattr(relative_parse, "BLOCK_BYTES", 50_000)
    rng = random.Random(8)
    passages = [prose(i, 20 + 4 * i) for i in range(20)]
    texts = []
    for i in range(400):
        parts = [prose(1000 + 10 * i + k, rng.randrange(1, 60)) for k in range(3)]
        parts[1:1] = [rng.choice(passages)] if i % 3 else []
        parts += [passages[3]] * (i % 5 == 0)
        texts.append("\n".join(parts))
    texts += ["again " * 90, "two words " * 40, prose(5, 34), prose(5, 34), prose(6, 35), prose(6, 35)]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(texts)])
    check(docs, 35)


def test_untouched_texts_keep_their_layout(spark):
    same = prose(3, 50)
    docs = documents(spark, [(1, "a  b\n\nc ", "x"), (2, f"one\n {same}", "x"), (3, f"{same}\ntwo ", "x"), (4, None, "x")])
    rows = relative_parse.remove_repeats(docs, keep_layout=True).collect()
    assert {r["doc_id"]: r["kept_text"] for r in rows} == {1: "a  b\n\nc ", 2: "one", 3: "two", 4: None}


def test_odd_rows_and_short_spans(spark):
    check(odd_documents(spark), 35)
    few = documents(spark, [(i, " ".join(random.Random(i).choices("abc", k=i % 23)), "a") for i in range(120)])
    check(few, 5)
    check(few, 12)
    assert relative_parse.remove_repeats(few.limit(0)).count() == 0
