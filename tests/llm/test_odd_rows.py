"""Corpus operators on repeated rows, missing keys and clashing columns, and the pages of
sites that name their elements in unusual ways. All texts here are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelscope.llm import decontamination, licenses, page_text, repeated_passages, sharding

DOCS = "doc_id long, text string"
QUOTE = " ".join(f"word{i}" for i in range(25))


def test_a_contaminated_row_that_occurs_twice(spark):
    docs = spark.createDataFrame([(1, f"so {QUOTE} then"), (1, f"so {QUOTE} then"), (2, "clean"), (None, QUOTE)], DOCS)
    items = spark.createDataFrame([(7, QUOTE), (7, QUOTE)], "item_id long, text string")
    rows = decontamination.contamination_report(docs, items).collect()
    assert sorted((r["doc_id"] or 0, r["n_hit"], r["n_items"]) for r in rows) == [(0, 0, 0), (1, 25, 1), (1, 25, 1), (2, 0, 0)]


def test_the_pipeline_drops_both_copies_of_a_contaminated_row(spark, sf0001):
    item = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).where("length(text) > 100").first()
    docs = spark.createDataFrame([(1, item["text"]), (1, item["text"]), (2, "clean")], DOCS)
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_passages(spark, docs, sf0001).collect()] == [2]


def test_a_licence_that_occurs_twice(spark):
    text = "This project is licensed under the MIT License."
    rows = licenses.licenses_found(spark.createDataFrame([(1, text), (1, text), (2, text)], DOCS)).collect()
    assert len(rows) == 3 and len({tuple(r["licenses"]) for r in rows}) == 1 and rows[0]["licenses"]


def test_a_page_that_occurs_twice(spark):
    pages = [(1, "http://a.test/x", "<p>one</p><p>both</p>")] * 2 + [(2, "http://a.test/y", "<p>two</p><p>both</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = page_text.extracted(df, "page_id", F.col("url"), F.col("html")).collect()
    assert sorted((r["page_id"], r["text"]) for r in rows) == [(1, "one"), (1, "one"), (2, "two")]


def test_a_text_without_key_keeps_its_passage(spark):
    df = spark.createDataFrame([(None, QUOTE * 4), (1, QUOTE * 4)], DOCS)
    rows = repeated_passages.deduplicated(df, "doc_id", F.col("text")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"] > 0) for r in rows) == [(0, False), (1, True)]


def test_shards_keep_columns_of_any_name(spark):
    df = spark.createDataFrame([(i, f"s{i % 3}", i, i, "x") for i in range(20)], "id long, source string, _value long, row long, curve string")
    rows = sharding.hilbert_shards(df, ["source", "_value"], 4, [F.col("id")])
    assert rows.columns == ["id", "source", "_value", "row", "shard", "slot", "curve"]
    assert sorted((r["id"], r["_value"]) for r in rows.collect()) == [(i, i) for i in range(20)]


def test_written_shards_are_read_back_pruned(spark, tmp_path):
    df = spark.createDataFrame([(i, i % 7) for i in range(50)], "id long, size long")
    placed = sharding.hilbert_shards(df, ["size"], 5, [F.col("id")])
    sharding.write_shards(placed, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, back.select(*placed.columns).collect())) == sorted(map(tuple, placed.collect()))
    assert back.where("shard = 2").count() == 10


@pytest.mark.parametrize("markup,text", [
    ("<article><p class='ad'>Buy</p><p>Text</p></article>", "Text"),
    ("<article><p class=comment>Nice!<p>Text<div>More</div></article>", "Text\nMore"),
    ("<article><div class='market-share-table'>Shares</div><div id=share>Tell</div>Text</article>", "Shares\nText"),
    ("<article><div class='share-buttons'>Tell</div><p class='notice-period'>A month</p></article>", "A month"),
])
def test_class_names_in_an_article(markup, text):
    assert page_text.main_text(markup, None) == text


def test_pages_without_article_keep_what_the_neighbour_lacks():
    page = "<div>Site</div><div>First news</div><div>Imprint</div>"
    other = "<div>Site</div><div>Second news</div><div>Imprint</div>"
    codes = page_text.line_codes([line for line, _, _ in page_text.text_lines(other)])
    assert page_text.main_text(page, codes) == "First news"
