"""Written tables, and blocks that delete them again."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

from parcelscope.llm.storage import temporary_tables, written
from parcelscope.session import run_dir


def folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://").removeprefix("file:"))


def test_only_tables_of_the_block_are_deleted(spark):
    rows = spark.range(5)
    before = written(rows, "rows")
    with temporary_tables(spark):
        outer = written(rows, "rows")
        with temporary_tables(spark):
            inner = folder(written(rows, "rows"))
        assert not os.path.exists(inner) and outer.count() == 5
        lasting, outer = written(outer, "rows", lasting=True), folder(outer)
    assert not os.path.exists(outer) and lasting.count() == before.count() == 5


def test_tables_are_deleted_on_an_error(spark):
    with pytest.raises(ValueError), temporary_tables(spark):
        left = folder(written(spark.range(5), "rows"))
        raise ValueError
    assert not os.path.exists(left) and written(spark.range(2), "rows").count() == 2


def test_the_pipeline_leaves_one_table_per_stage(spark, sf0001):
    shared = os.path.dirname(os.path.dirname(run_dir(spark, "rows"))).removeprefix("file://").removeprefix("file:")

    def tables() -> list[str]:
        return sorted(name for name in os.listdir(shared) for _ in os.listdir(os.path.join(shared, name)))

    written(spark.range(1), "rows")
    before = tables()
    corpus_pipeline.run(spark, sf0001)
    after = tables()
    for name in before:
        after.remove(name)
    assert after == sorted(name for name, _ in corpus_pipeline.STAGES)
