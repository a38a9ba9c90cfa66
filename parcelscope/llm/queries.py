"""One job per corpus operator over the tables of a data folder.

Each takes ``(spark, data_dir)``, reads whole tables and returns one row per document or
page with its production parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import (
    decontamination,
    disclosure,
    language,
    licenses,
    line_quality,
    mixing,
    page_text,
    periodic_runs,
    quality_rules,
    repeated_passages,
    resampling,
    sharding,
    similar_texts,
)
from parcelscope.llm.text import SPACED_WORD, count_matches
from parcelscope.session import join_path

N_SHARDS = 16
LANGUAGES = ("en", "de", "fr", "es")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def shard_by_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards of equal row counts along a Hilbert curve through source,
    language and text size."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = sharding.hilbert_shards(docs, ["source", "lang", "size"], N_SHARDS, [F.col("doc_id")])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item."""
    docs, items = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(docs, items)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by the line model, trained on labelled documents outside a
    held-out quarter (crc32 of the id's digits, modulo 4, equal to 2)."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (fold == 2).alias("held_out"))
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = line_quality.train(docs.where("not held_out"), labels)
    scored = docs.select("doc_id", "held_out", line_quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, repeating."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", count_matches(F.col("text"), SPACED_WORD).alias("n_words")
    )
    mix = mixing.mixed(docs, F.col("source"), F.col("n_words"), F.col("doc_id"))
    return mix.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur again."""
    docs = table(spark, data_dir, "documents")
    rest = repeated_passages.deduplicated(docs, "doc_id", F.col("text"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def recognise_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return licenses.licenses_found(table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document from its text, its declared language and its source."""
    docs = table(spark, data_dir, "documents")
    return language.identified(
        docs, "doc_id", F.col("text"), LANGUAGES, declared=F.col("lang"), host=F.col("source")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text signals of each document and whether it passes the certified quality rules."""
    report = quality_rules.rule_report(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return report.select(*first, *(c for c in report.columns if c not in first))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page and its number of code points."""
    pages = table(spark, data_dir, "pages")
    texts = page_text.extracted(pages, "page_id", F.col("url"), F.col("html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def link_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more of their five-word
    shingles."""
    docs = table(spark, data_dir, "documents")
    linked = similar_texts.similarity_components(docs, "doc_id", F.col("text"))
    return linked.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def resample_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance of each document for matching the benchmark's wording, and the ranks of
    the 5% that are drawn from documents of 20 words or more."""
    docs, items = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    scored = resampling.importance_scores(docs, "doc_id", F.col("text"), items, F.col("text"))
    ranked = resampling.with_ranks(scored, "doc_id", F.col("n_words") >= 20, 5)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def find_sensitive_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, and the terms beside it that would reveal it."""
    found = disclosure.sensitive_spans(table(spark, data_dir, "documents"), "doc_id", F.col("text"))
    base = ("email", "ip", "card", "phone")
    own = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select(
        "doc_id",
        *((F.size("spans") - F.size(F.array_remove("spans.kind", kind))).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(_listed(own, "kind", "start", "end"), 256).alias("base_sha256"),
        _listed(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of periodic runs, the longest of them (in a tie the first,
    then the one of the smallest period), and digests of all runs and of the text without
    its repetitions."""
    found = periodic_runs.periodic_runs(docs, "doc_id", F.col("text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.withColumn("_top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        "_top.start", "_top.length", "_top.period",
        F.expr("_top.length * 1000 div _top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _listed(spans: Column, *parts: str) -> Column:
    """Spans as text: their parts joined by colons, the spans by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", *(s[p].cast("string") for p in parts))), ",")
