"""Users' columns keep their names and values, whatever names the operators use themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import bpe
from quarry.llm.mixing import mix_sources
from quarry.llm.page_text import main_text
from quarry.llm.relative_parse import remove_repeats
from quarry.llm.url_templates import judge_urls
from tests.llm.rows import documents, prose

CLASHING = ["whole", "last_slot", "kept_text", "score", "component", "predicted", "n_shingles", "n_words", "n_removed",
            "source_size", "target", "copies", "words", "slot"]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with one value per clashing column, made from the id, and a map column."""
    rows = documents(spark, [(i, prose(i), "ab"[i % 2]) for i in range(20)])
    named = {name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in CLASHING}
    return rows.withColumns(named | {"tags": F.create_map(F.lit("id"), F.col("doc_id"))})


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[1:4]])
def test_stages_leave_other_columns_alone(spark, docs, stage):
    made = stage(spark, docs, "")
    assert made.columns == docs.columns
    rows = made.collect()
    assert rows
    for row in rows:
        assert all(row[name] == f"{name}{row['doc_id']}" for name in CLASHING)
        assert row["tags"] == {"id": row["doc_id"]} and row["size"] == -1


def test_operators_take_maps_and_their_working_names(docs):
    assert mix_sources(docs).where("last_slot = concat('last_slot', doc_id)").count() == 20
    assert remove_repeats(docs).where("whole = concat('whole', doc_id)").count() == 20


def test_urls_beside_columns_of_working_names(spark):
    pages = spark.createDataFrame([("https://a.org/x/1", "mine", 4, "own")], "url string, label string, learned int, literals string")
    row = judge_urls(pages).first()
    assert (row["label"], row["learned"], row["literals"], row["verdict"]) == ("mine", 4, "own", "allow")


def test_deeply_nested_wrappers():
    depth = 1100
    page = "<div class='sidebar'>" * depth + f"<p>{prose(1)}</p>" + "</div>" * depth
    assert main_text(page) == prose(1)


def test_long_chunks_are_forgotten(monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY_BYTES", 50_000)
    coder = bpe.Tokenizer(bpe.vocabulary_path())
    for i in range(40):
        text = "".join(chr(0x4E00 + (i * 7919 + k * 31) % 20_000) for k in range(1500))
        assert coder.decode(coder.encode([text])[0]) == text
        assert coder.held < 100_000
