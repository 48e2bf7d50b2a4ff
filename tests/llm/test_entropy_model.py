"""Language-model scores against plain counting, and their gain on texts held out."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pyspark.sql.functions as F
import pytest

from quarry.llm import entropy_model
from tests.llm.rows import documents, odd_documents, prose


def held(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def test_counts_and_base_scores(spark, monkeypatch):
    monkeypatch.setattr(entropy_model, "BLOCK_BYTES", 60_000)
    docs = odd_documents(spark).unionByName(documents(spark, [(100 + i, prose(i).title(), "a") for i in range(80)]))
    flag = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    rows = entropy_model.score_language(docs, flag).collect()
    texts = [(r["doc_id"], [*(r["text"] or "").lower().split(), None]) for r in docs.collect()]
    counts = Counter(w for i, words in texts if not held(i) for w in words)
    total = sum(counts.values())
    want = sorted((str(i), len(words), sum(counts[w] > 0 for w in words),
                   round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), 4)) for i, words in texts)
    assert want == sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in rows)
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in rows)
    assert entropy_model.score_language(docs.limit(0), flag).count() == 0


def test_context_helps_on_held_out_texts(spark):
    rng = random.Random(4)
    languages = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("ng", "tz", "lle", "os")]
    rows = [(i, " ".join(rng.choices(languages[i % 4], k=60)), "a") for i in range(1500)]
    scored = entropy_model.score_language(documents(spark, rows), F.col("doc_id") % 5 == 0)
    base, score = scored.where("doc_id % 5 = 0").agg(F.avg("base_score"), F.avg("score")).first()
    assert score > 0.85 * base
    assert score == pytest.approx(scored.where("doc_id % 5 != 0").agg(F.avg("score")).first()[0], rel=0.05)
