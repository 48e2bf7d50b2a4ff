"""Removal of earlier byte strings against a plain scan of all windows."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import suffix_order
from tests.llm.rows import odd_documents, prose


def expected(rows: list[tuple], size: int) -> list[tuple]:
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - size + 1):
            window = raw[i:i + size]
            if window in seen:
                gone[i:i + size] = True
            seen.add(window)
        spans = np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
        out.append((doc, len(raw), int(gone.sum()), int(spans), bytes(np.frombuffer(raw, np.uint8)[~gone])))
    return out


@pytest.mark.parametrize("size,common", [(100, 2000), (100, 3), (30, 5), (7, 2000)])
def test_first_strings_match_a_plain_scan(spark, monkeypatch, size, common):
    monkeypatch.setattr(suffix_order, "BLOCK_BYTES", 20_000)
    passage, line = prose(900, 40), "A common line that is shorter than one window but not by much, no, not at all."
    texts = [prose(i, 20 + i) for i in range(60)] + [prose(i, 5) + f" {line} " + prose(i + 100, 9) for i in range(20)]
    texts += [prose(i, 9) + passage[:40 * i] + prose(i + 50, 9) for i in range(12)] + ["a" * 500, "ab" * 300, "a" * 99, "é" * 90, None, ""]
    texts += [texts[40]] * 5 + [texts[50][:150] + "X" + texts[50][151:]] * 2
    rows = [(11 * i % len(texts), text) for i, text in enumerate(texts)]
    assert len({r[0] for r in rows}) == len(rows)
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows + [(None, texts[30])]], "doc_id long, text string, n_spans int, start string")
    got = suffix_order.remove_earlier_strings(docs, size, common).collect()
    assert got[0]["start"] == "x"
    found = sorted([(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in got],
                   key=lambda r: (r[0] is None, r[0]))
    assert found == expected(rows + [(None, texts[30])], size)


def test_repeated_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    got = {(r["doc_id"], r["n_removed"], r["n_bytes"]) for r in suffix_order.remove_earlier_strings(docs).collect()}
    size = len(prose(2))
    assert {(1, 0, size), (6, size, size), (2, 0, 0)} <= got
    assert suffix_order.remove_earlier_strings(docs.limit(0)).count() == 0


def test_strings_are_sorted_into_equal_groups():
    rng = np.random.default_rng(5)
    data = rng.integers(97, 99, 4000).astype(np.uint8)
    data[2000:3000] = data[500:1500]
    for size in (3, 12, 40, 100):
        at = np.arange(len(data) - size - 16)
        members, same = suffix_order.equal_strings(data, at, size)
        names = {data[i:i + size].tobytes(): set() for i in at}
        assert sorted(members) == at.tolist()
        for i, j in zip(members.tolist(), same.tolist()):
            names[data[i:i + size].tobytes()].add(j)
        assert all(len(found) == 1 for found in names.values()) and len({min(x) for x in names.values()}) == len(names)
