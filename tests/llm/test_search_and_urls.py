"""Exact vector search and URL verdicts."""

from __future__ import annotations

import numpy as np

from quarry.llm import metric_tree, url_templates


def test_top_inner_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "BLOCK", 300)
    monkeypatch.setattr(metric_tree, "PAGE", 16)
    rng = np.random.default_rng(1)
    centres = rng.integers(-40, 40, (8, 6))
    vectors = centres[rng.integers(0, 8, 900)] + rng.integers(-6, 7, (900, 6))
    vectors[::3] = vectors[0]  # a third of all rows are the same
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(0, rows[0][1]), (None, [1] * 6), (5000, None), (5001, [1, 2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<bigint>")
    found = metric_tree.top_inner_products(table, table.where("vec_id % 20 = 0 or vec_id > 5000"), 7).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 900, 20))
    for query, matches in got.items():
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:7]
        assert matches == [(k + 1, i, scores[i]) for k, i in enumerate(order)]
    assert metric_tree.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_valid_vectors(spark):
    rows = [([1.0, 2.0],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf"), 1.0],), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(metric_tree.valid_vector(table["v"])).collect()] == [True, False, False, False, False, True]


def test_rules_and_templates(spark):
    urls = {"HTTP://Sub.Example.ORG/es/1?x=/": ("sub.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://example.org/en/2#a": ("example.org", "/en/2", "org/", "allow"),
            "http://notexample.com/fr/": ("notexample.com", "/fr/", "com/fr/", "allow"),
            "http://org?q": ("org", "", None, None), "no url": ("", "", None, None), None: ("", "", None, None),
            "a://b://c/d": ("b:", "//c/d", None, None)}
    made = [f"http://site.com/{part}/{i}" for i in range(60) for part in ("good", "junk")]
    rows = [(i, u, "x") for i, u in enumerate([*urls, *made, *made[:3]])]
    pages = spark.createDataFrame(rows, "page_id int, url string, verdict string")
    rules = url_templates.RULES | {f"com/good/{i}": "allow" for i in range(1, 4)} | {f"com/junk/{i}": "block" for i in range(1, 4)}
    judged = {r["url"]: r for r in url_templates.judge_urls(pages, rules).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        row = judged[url]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict or verdict is None and row["verdict"] in ("allow", "block")
    for url in made:
        assert judged[url]["verdict"] == ("allow" if "good" in url else "block")
        assert judged[url]["template"] in ("/good/*", "/junk/*")
    assert url_templates.judge_urls(pages).count() == len(rows)
    assert url_templates.judge_urls(pages.limit(0)).count() == 0
