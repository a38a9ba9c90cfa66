"""Turn raw documents into mixed, sharded training data, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the one before
it kept; :func:`run` writes each stage's result as Parquet and reads it back, so a lost
executor costs no earlier stage. The stages need a ``doc_id`` per document and the columns
``text``, ``lang`` and ``source``; further columns are carried along. Nulls are allowed
everywhere: a document without id is never dropped as a copy or as contaminated. Rows that
share a ``doc_id`` stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import decontamination, language, mixing, sharding, similar_texts
from parcelscope.llm.queries import LANGUAGES, N_SHARDS, table
from parcelscope.llm.storage import temporary_tables, written
from parcelscope.llm.text import SPACED_WORD, count_matches


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` except those whose ``doc_id`` is among the ``rejected``."""
    rejected = written(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no known language is recognised, such as texts without letters."""
    found = language.identified(
        docs, "doc_id", F.col("text"), LANGUAGES, declared=F.col("lang"), host=F.col("source")
    )
    return _without(docs, found.where("not accepted"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by near-equal texts, keep the one with the smallest id."""
    linked = similar_texts.similarity_components(docs, "doc_id", F.col("text"))
    return _without(docs, linked.where("component != doc_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quote ten or more consecutive words of a benchmark item."""
    return _without(docs, decontamination.contamination(docs, table(spark, data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin documents until the sources' words are in the ratio 1, 2, 3, repeating."""
    mix = mixing.mixed(docs, F.col("source"), count_matches(F.col("text"), SPACED_WORD), F.col("doc_id"))
    return mixing.emitted(mix)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``shard``, ``slot`` and ``curve``: shards along a Hilbert curve through source,
    language and text size."""
    added = ("shard", "slot", "curve")
    rows = docs.select(
        F.struct(*(c for c in docs.columns if c not in added)).alias("row"),
        "doc_id", "source", "lang", F.octet_length(F.coalesce("text", F.lit(""))).alias("size"),
    )
    placed = sharding.hilbert_shards(rows, ["source", "lang", "size"], N_SHARDS, [F.col("doc_id")])
    return placed.select("row.*", *added)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``. What a stage writes on the way to its
    result is deleted once the result is written."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = written(stage(spark, docs, data_dir), name, lasting=True)
    return docs
