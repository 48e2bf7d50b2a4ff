"""Collocations against counts taken phrase by phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter

from quarry.llm.collocations import collocations
from tests.llm.rows import odd_documents, prose


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words_of = Counter(), Counter()
    for lang, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of["und" if lang is None else lang] += len(words)
            counts.update(("und" if lang is None else lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {g for g in counts if len(g) > 2 and counts[g] >= least}
    inside = {(g[0], *g[i:j]) for g in frequent for i in range(1, len(g)) for j in range(i + 2, len(g) + 1)
              if j - i < len(g) - 1 and counts[g] >= counts[(g[0], *g[i:j])]}
    found = []
    for lang, *words in frequent - inside:
        a, n = counts[(lang, *words)], words_of[lang]
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r, n))
    out = []
    for lang in sorted({f[0] for f in found}):
        ranked = sorted(f for f in found if f[0] == lang)[:top]
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (_, s, a, p, l, r, n) in enumerate(ranked)]
    return out


def test_collocations_match_plain_counts(spark):
    made = [("en", "The river, the river! THE river\tstone a a a a a. a a"), ("en", None), ("en", ""), (None, "é ü é ü; é ü é"),
            ("", "x y. x y x y"), ("en", "fr fr en"), ("fr", "en en fr")] + [("en" if i % 3 else "fr", prose(i, 400)) for i in range(20)] + [("fr", prose(3, 400))] * 4
    docs = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(made)], "doc_id long, lang string, text string, phrase string")
    for least, top in ((20, 2000), (2, 2000), (3, 50)):
        got = [tuple(r) for r in collocations(docs, least, top).orderBy("lang", "rank").collect()]
        assert got == expected(made, least, top)
    assert len(got) > 100
    assert collocations(docs.limit(0)).count() == 0


def test_collocations_of_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("source", "lang")
    rows = [(r["lang"], r["text"]) for r in docs.collect()]
    assert [tuple(r) for r in collocations(docs, 30).orderBy("lang", "rank").collect()] == expected(rows, 30, 2000)
