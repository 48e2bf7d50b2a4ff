"""The Jaccard join against a brute-force version over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import group_matrix
from quarry.llm.components import components
from tests.llm.rows import documents, odd_documents, prose


def shingles(text: str | None, words: int) -> set:
    split = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(split[i:i + words]) for i in range(max(1, len(split) - words + 1))} if split else set()


def brute_force(rows: list[tuple], words: int, percent: int) -> dict[int, frozenset]:
    """The positions of all rows connected with each row."""
    sets = [shingles(text, words) for _, text in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for k in range(i):
            both = len(one & sets[k])
            if both and 100 * both >= percent * (len(one) + len(sets[k]) - both):
                old, new = group[i], group[k]
                group = [new if g == old else g for g in group]
    return {i: frozenset(k for k, g in enumerate(group) if g == group[i]) for i in range(len(rows))}


def edited(text: str, rng: random.Random, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("batch_bytes", [1 << 20, 3000])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, words, percent, batch_bytes):
    monkeypatch.setattr(group_matrix, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(group_matrix, "GROUP", 4)
    rng = random.Random(words)
    passage = prose(77, 60)
    texts = [prose(i, rng.choice([1, 2, 4, 9, 30, 120])) for i in range(150)]
    for family in range(12):
        base = prose(1000 + family, rng.choice([12, 40, 90, 200]))
        texts += [edited(base, rng, rng.randrange(6)) for _ in range(12)]
        for _ in range(8):  # chains whose ends differ more than neighbours do
            base = edited(base, rng, 2)
            texts.append(base)
    texts += [passage + " " + prose(5000 + i, rng.choice([3, 6, 10, 20])) for i in range(60)]
    texts += ["Same TEXT here", "same text here", "same text", "a a a a a a a", "a a a a a", "", None, " \n"]
    rows = list(enumerate(texts))
    got = group_matrix.with_near_copies(documents(spark, [(i, t, "a") for i, t in rows]), words, percent).collect()
    assert len(got) == len(rows)
    component = {r["doc_id"]: r["component"] for r in got}
    want = brute_force(rows, words, percent)
    for r in got:
        assert r["n_shingles"] == len(shingles(r["text"], words))
        if r["n_shingles"]:
            assert {i for i, c in component.items() if c == r["component"]} == want[r["doc_id"]]
        else:
            assert r["component"] is None


def test_odd_rows(spark):
    rows = group_matrix.with_near_copies(odd_documents(spark)).collect()
    assert len(rows) == 10
    assert len({r["component"] for r in rows if r["text"] == prose(2)}) == 1
    assert group_matrix.with_near_copies(odd_documents(spark).limit(0)).count() == 0


def test_one_of_each_stays(spark):
    rows = odd_documents(spark).unionByName(documents(spark, [(-5, prose(2) + " end", "z"), (30, "", "a")]))
    kept = group_matrix.one_of_each(rows)
    assert kept.columns == rows.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(ids, key=str) == sorted([-5, None, 2, 3, 4, 5, 7, 8, 30], key=str)


def test_every_linked_pair_shares_a_cell():
    rng = np.random.default_rng(2)
    for size in [*range(1, 40), 90, 300, 1500]:
        for percent in (80, 90, 95):
            same = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            apart = size * (100 - percent) // percent
            ours = apart // 2
            sets = [np.sort(np.concatenate([same, rng.integers(0, 1 << 63, n, dtype=np.uint64)])) for n in (ours, apart - ours)]
            rows = np.cumsum([0, *map(len, sets)])
            found = [set(), set()]
            for cell, text in group_matrix.cells(np.concatenate(sets), rows, percent):
                for c, t in zip(cell.tolist(), text.tolist()):
                    found[t].add(c)
            assert found[0] & found[1]


def test_linked_pairs_agree_on_enough_parts():
    rng = np.random.default_rng(3)
    for size in [*range(1, 40, 3), 300, 700, 3000]:
        for percent in (80, 90):
            apart = size * (100 - percent) // percent
            tokens = rng.integers(0, 1 << 63, size + apart, dtype=np.uint64)
            sets = [np.sort(tokens[:size + apart // 2]), np.sort(np.concatenate([tokens[:size], tokens[size + apart // 2:]]))]
            found = [set(), set()]
            for cell, text in group_matrix.cells(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), percent):
                for c, t in zip(cell.tolist(), text.tolist()):
                    found[t].add(c)
            both = found[0] & found[1]
            assert len(both) >= group_matrix.AGREE or any(c % 2 for c in both)
            assert len(found[0]) < 300 or size > 700


def test_only_texts_that_may_link_are_sent_to_other_batches(spark):
    members = spark.createDataFrame([(k, 10 if k < 5 else 20, 100) for k in range(1, 9)], "key long, batch long, bytes long")
    shared = [(cell, 5, 1) for cell in (2, 4, 6)] + [(8, 6, 2), (9, 7, 3)]  # three parts, one part, one single shingle
    sent = group_matrix.met_elsewhere(spark.createDataFrame(shared, "cell long, key long, pivot long"), members).collect()
    assert sorted(r["key"] for r in sent) == [1, 3, 5, 7]
    assert len({r["batch"] for r in sent}) == 1


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(10, 30)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (3, 2), (2, 3), (None, 4)], "a long, b long")
    got = {r["key"]: r["component"] for r in components(links).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(10, 30)} | {3: 2}
