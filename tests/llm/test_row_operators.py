"""Operators that judge, score, encode or extract row by row."""

from __future__ import annotations

import base64
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import pytest
import zstandard
from tokenizers import Tokenizer

from quarry.llm import bpe, classifier, compression, mixing, page_text
from tests.llm.rows import documents, odd_documents, prose

ODD = ["aaaa" * 50, "  a  b \n\n c\t d", "I'll we've 'tis 12³½ ok", "<|endoftext|>x<|endoftext|>", "\x85\x1c \u3000é", "",
       "word\xa0 \xa0 \xa0 next", "a\n\n \n\nb", "line\n ", "a\xa0 b \xa0c", "a  b   c "]


def test_bpe_matches_the_tokenizers_library(spark):
    docs = odd_documents(spark)
    extra = documents(spark, [(100 + i, text, "odd") for i, text in enumerate(ODD)])
    rows = bpe.decode_ids(bpe.encode_texts(docs.unionByName(extra))).collect()
    assert len(rows) == 10 + len(ODD)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs.limit(0)).count() == 0


def test_bpe_merges_near_ranks_of_many_words_together(monkeypatch):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("aabdeehinorstü"), rng.integers(1, 14))) for _ in range(5000)]
    text = " ".join(w + rng.choice(["", "", ",", ".\n" + w.title(), "'s"]) for w in words) + " " + "".join(words[:60])
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    calls, ranks = [], bpe.PairIndex.ranks
    monkeypatch.setattr(bpe.PairIndex, "ranks", lambda *given: calls.append(1) or ranks(*given))
    coder = bpe.Tokenizer(path)
    coder.encode([" ".join(words)])
    assert len(calls) < 800  # one rank at a time takes thousands
    got = np.frombuffer(coder.encode([text])[0], "<u4").tolist()
    assert got == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_quality_scores_need_little_memory():
    texts = pa.array([f"{prose(i)} " * 20 for i in range(3000)])
    tracemalloc.start()
    classifier.mean_margins(texts, np.zeros(classifier.KINDS * classifier.BUCKETS, np.float32))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 4 << 20 and peak < 32 << 20


def counted(text: str) -> tuple:
    """Word and line counts in plain Python."""
    words = text.split()
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.split()]
    return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(hit)


def test_compression_rules(spark):
    repeated = "again and again it says\n" * 60
    rng = np.random.default_rng(3)
    noise = " ".join(base64.b64encode(rng.bytes(45)).decode() for _ in range(200))
    docs = odd_documents(spark).unionByName(documents(spark, [(20, repeated, "a"), (21, noise, "a"), (22, "a b\na b\n\n\nc", "a")]))
    rows = compression.compression_rules(docs).collect()
    assert len(rows) == 13
    for row in rows:
        got = row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]
        assert got == counted((row["text"] or "").replace("\u3000", "x"))
        if row["ratio"] is not None:
            raw = row["text"].encode()
            assert row["ratio"] == len(zstandard.ZstdCompressor(level=3).compress(raw)) / len(raw)
    kept = {row["doc_id"]: row["kept"] for row in rows}
    assert not any(kept[i] for i in (2, 3, 4, 7, 20, 21))
    assert compression.compression_rules(docs.limit(0)).count() == 0


def test_junk_counts_alike_at_either_end_of_a_text():
    rng = np.random.default_rng(5)
    compressor = zstandard.ZstdCompressor(level=compression.LEVEL)
    words = ["".join(rng.choice(list("abcdefghilmnoprstu"), rng.integers(2, 9))) for _ in range(900)]
    accepted = Counter()
    for _ in range(40):  # made-up prose with encoded random bytes before or after it
        good = " ".join(rng.choice(words, 1000)).encode()
        junk = base64.b64encode(rng.bytes(1425))
        for place, text in {"none": good[:3948], "end": good[:2048] + junk, "start": junk + good[:2048]}.items():
            accepted[place] += compression.judge(text, compressor)[2]
    assert accepted["none"] == 40 and accepted["start"] == accepted["end"] == 0


def filled(sizes: dict, weights: dict, epochs: float) -> dict:
    """Targets by clamping one source after another."""
    free, left, target = set(sizes), float(sum(sizes.values())), {}
    while free:
        unit = left / sum(weights[s] for s in free)
        over = {s for s in free if unit * weights[s] > epochs * sizes[s]}
        for s in over or set(free):
            target[s] = epochs * sizes[s] if over else unit * weights[s]
            left -= target[s] if over else 0
            free.discard(s)
    return target


def test_mixing_meets_its_targets(spark):
    counts = {"a": 400, "b": 100, "c": 3, "d": 50, None: 30}
    rows = [(i * 1000 + k, prose(i * 1000 + k, 30 + k % 40), s) for i, (s, n) in enumerate(counts.items()) for k in range(n)]
    docs = documents(spark, rows + [(-1, None, "a"), (-2, "", None)])
    mixed = mixing.mix_sources(docs)
    got = mixed.collect()
    assert len(got) == len(rows) + 2
    sizes = Counter()
    taken = Counter()
    for row in got:
        assert row["size"] == len((row["text"] or "").split()) and 0 <= row["copies"] <= 3
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["size"] * row["copies"]
    weights = {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    want = filled(sizes, weights, 3)
    for row in got:
        assert row["target"] == pytest.approx(want[row["source"]]) and row["source_size"] == sizes[row["source"]]
    assert all(abs(taken[s] - want[s]) <= 120 for s in want)
    again = {row["doc_id"]: row["copies"] for row in mixing.mix_sources(docs.repartition(7)).collect()}
    assert again == {row["doc_id"]: row["copies"] for row in got}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(odd_documents(spark)).count() == 10


def test_copies_of_one_text_are_taken_in_part(spark):
    rows = [(i, prose(1, 50), "copies") for i in range(1000)]
    rows += [(1000 + i, prose(2 if i % 3 == 0 else i, 50), "some") for i in range(1000)]
    rows += [(2000 + i, prose(i, 50), "other") for i in range(1000)]
    weights = spark.createDataFrame([("copies", 1.0), ("some", 1.0), ("other", 4.0)], "source string, weight double")
    mixed = mixing.mix_sources(documents(spark, rows), weights)
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) <= 0.01 * 50_000 for r in taken.collect())


PAGE = """<html><head><title>T</title><style>p{}</style><script>if (a<b) "<p>no</p>"</script></head><body>
<header><p>Site name and motto, long enough to look like text of an article, but it is not one.</p></header>
<nav><ul><li><a href="/">Home</a></li><li>More</li></ul></nav><div class="cookie-notice"><p>We use cookies</p></div>
<article><h1>Title &amp; more</h1><p>%s</p><div class="ad">Buy now</div><p>Short.</p><p>%s<br>after  a
break</p><form><p>Your name</p></form><p>End</p></article>
<section id="comments"><p>%s</p></section><aside>Related</aside><footer>&copy; 2020</footer></body></html>"""


def test_page_text_keeps_the_article(spark):
    one, two = prose(5, 40), prose(6, 30)
    pages = spark.createDataFrame(
        [(1, PAGE % (one, two, prose(7, 90))), (2, None), (3, ""), (4, "<p>Just a word"), (5, "<nav>menu</nav>"),
         (6, PAGE.replace("article>", "div>") % (one, two, prose(7, 90))), (7, "<article><p>cut &am"),
         (8, f"<nav>Home</nav><div>Log in</div><div class='banner'>Sale</div><div><h1>Headline</h1></div><div class='share'>Share</div>"
             f"<div><p>{one}</p></div><div class='ad'>Buy</div><div>Between</div><div class='ad'>Buy</div>"
             f"<div><p>{two}</p><form>Mail</form><p>End</p></div>")], "page_id int, html string")
    text = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    assert text[1] == "\n".join(["Title & more", one, "Short.", two + " after a break", "End"])
    assert text[2] == text[3] == text[5] == "" and text[4] == "Just a word" and text[7] == "cut &am"
    assert text[6] == text[1]
    assert text[8] == "\n".join(["Headline", one, "Between", two, "End"])


def test_page_text_keeps_articles_in_named_wrappers(spark):
    one = prose(8, 60)
    names = ["class='content has-sidebar'", "id='page' class='header-fixed'", "class='elementor-widget'", "class='widget'"]
    pages = [f"<body><nav>Home</nav><div {name}><{tag}><h1>Title</h1><p>{one}</p></{tag}><div class='sidebar-left'>Side</div></div>"
             f"<div id='comments'><article class='comment'>{prose(9, 200)}</article></div>" for name in names for tag in ("article", "div")]
    pages.append(f"<main><h1>Title</h1><div class='widget'><p>{one}</p></div></main>")
    pages.append(f"<article><h1>Title</h1><p>{one}</p></article><div class='related-posts'><article>Another</article></div>")
    rows = spark.createDataFrame([(page,) for page in pages], "html string")
    assert {r["text"] for r in page_text.extract_main_text(rows).collect()} == {f"Title\n{one}"}


def test_classifier_holds_out_of_sample(spark):
    good = [(i, prose(i, 60), "g") for i in range(300)]
    bad = [(1000 + i, " ".join(w + "###" for w in prose(1000 + i, 40).split()), "b") for i in range(150)]
    bad += [(2000 + i, " ".join(w for w in prose(2000 + i, 12).split() for _ in range(6)), "b") for i in range(150)]
    docs = documents(spark, good + bad)
    labelled = docs.selectExpr("text", "int(source = 'g') as label", "doc_id")
    scored = classifier.classify_quality(docs, labelled.where("doc_id % 3 != 0"))
    held = scored.where("doc_id % 3 = 0").collect()
    right = sum(row["predicted"] == int(row["source"] == "g") for row in held)
    assert right >= 0.97 * len(held) and all(0 <= row["score"] <= 1 for row in held)
    odd = classifier.classify_quality(odd_documents(spark), labelled).collect()
    assert len(odd) == 10 and all(0 <= row["score"] <= 1 for row in odd)
    assert classifier.classify_quality(docs.limit(0), labelled.limit(0)).count() == 0
