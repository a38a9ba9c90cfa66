"""Find benchmark passages in a corpus through a positional inverted index.

The index holds one posting (term, document, position) for every corpus word that some
benchmark item uses. For each window of an item the rarest term is looked up first; its
postings fix where the item would have to start, and only there the lists of the other
terms are intersected, shifted by their offsets. Runs of matching words at least as long
as a window are exact phrase matches; :func:`near_matches` finds the terms of an item
close together in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.storage import written
from parcelscope.llm.text import ascii_lower, count_matches

# Words are runs of ASCII letters and digits and of any characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_rows(df: DataFrame, key: str, text: Column) -> DataFrame:
    """``key, position, term``: each word of each text, lower-cased (A-Z), in order.
    Positions are consecutive but may start at 0 or 1; null and wordless texts give none."""
    words = df.select(key, F.posexplode(F.split(text, NOT_WORD)).alias("position", "term"))
    return words.where("term != ''").withColumn("term", ascii_lower(F.col("term")))


class PhraseIndex:
    """A benchmark's items and the corpus postings of their terms, both written tables.

    ``items`` needs columns ``item_id`` and ``text``, ``docs`` ``doc_id`` and ``text``.
    Items without words never match; items shorter than ``width`` words match as a whole.
    """

    def __init__(self, docs: DataFrame, items: DataFrame, width: int = 10) -> None:
        self.width = width
        rows = items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text")
        rows = written(rows, "benchmark_items")
        self.item_ids = rows.select("item", "item_id")
        words = word_rows(rows, "item", F.col("text"))
        whole = Window.partitionBy("item")
        words = words.select(
            "item", "term",
            (F.col("position") - F.min("position").over(whole)).alias("offset"),
            F.count(F.lit(1)).over(whole).alias("length"),
        )
        ids = written(words.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id()), "terms")
        self.item_terms = written(words.join(ids, "term").drop("term"), "item_terms")
        postings = word_rows(docs.select("doc_id", "text"), "doc_id", F.col("text")).join(ids, "term")
        self.postings = written(postings.select("term_id", "doc_id", "position"), "postings")

    def _anchors(self) -> DataFrame:
        """``item, offset, term_id, first, last``: the rarest term of each window, and the
        item's offsets that the windows it stands for cover."""
        frequency = self.postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("n"))
        last_start = F.greatest(F.col("length") - self.width, F.lit(0))
        starts = F.sequence(
            F.greatest(F.col("offset") - self.width + 1, F.lit(0)).cast("long"),
            F.least(F.col("offset"), last_start).cast("long"),
        )
        windows = self.item_terms.join(frequency, "term_id", "left").select(
            "item", "length", F.explode(starts).alias("start"),
            F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term_id", "offset").alias("rarest"),
        )
        windows = windows.groupBy("item", "length", "start").agg(F.min("rarest").alias("rarest"))
        end = F.least(F.col("start") + self.width, F.col("length")) - 1
        return windows.groupBy("item", "rarest.offset", "rarest.term_id").agg(
            F.min("start").alias("first"), F.max(end).alias("last")
        )

    def phrase_matches(self) -> DataFrame:
        """``doc_id, item, start, words``: maximal runs of an item's words in a document
        that hold at least one whole window; ``start`` is a position of the index."""
        anchors = written(self._anchors(), "anchors")
        lined_up = (
            self.postings.join(anchors, "term_id")
            .groupBy("doc_id", "item", (F.col("position") - F.col("offset")).alias("shift"))
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        expected = (
            lined_up.select("doc_id", "item", "shift", F.explode(F.sequence("first", "last")).alias("offset"))
            .join(self.item_terms, ["item", "offset"])
            .withColumn("position", F.col("shift") + F.col("offset"))
        )
        present = written(expected, "expected_words").join(self.postings, ["doc_id", "position", "term_id"])
        along = Window.partitionBy("doc_id", "item", "shift").orderBy("position")
        # Repeated rows of a document repeat its postings; equal positions count once.
        run = F.col("position") - F.dense_rank().over(along)
        return (
            present.withColumn("_run", run)
            .groupBy("doc_id", "item", "shift", "length", "_run")
            .agg(F.min("position").alias("start"), (F.max("position") - F.min("position") + 1).alias("words"))
            .where(F.col("words") >= F.least(F.lit(self.width), F.col("length")))
            .select("doc_id", "item", "start", "words")
        )

    def near_matches(self, within: int) -> DataFrame:
        """``doc_id, item, position``: occurrences of an item's rarest term that have every
        other term of the item at most ``within`` words away, in any order."""
        frequency = self.postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("n"))
        terms = self.item_terms.select("item", "term_id").distinct()
        rarest = (
            terms.join(frequency, "term_id", "left")
            .groupBy("item")
            .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term_id"))["term_id"].alias("term_id"),
                 F.count(F.lit(1)).alias("terms"))
        )
        block = F.floor(F.col("position") / within)
        seeds = self.postings.join(written(rarest, "rarest_terms"), "term_id").select(
            "doc_id", "item", "terms", F.col("position").alias("at"),
            F.explode(F.array(block - 1, block, block + 1)).alias("block"),
        )
        wanted = written(seeds, "proximity_seeds").join(terms, "item")
        return (
            wanted.join(self.postings.withColumn("block", block), ["doc_id", "block", "term_id"])
            .where(F.abs(F.col("position") - F.col("at")) <= within)
            .groupBy("doc_id", "item", "at", "terms")
            .agg(F.count_distinct("term_id").alias("found"))
            .where("found = terms")
            .select("doc_id", "item", F.col("at").alias("position"))
        )


def contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """One row per document with benchmark passages: ``doc_id``, ``n_hit`` (words inside
    any matched window) and ``item_ids`` (distinct ids of the items found, null left out)."""
    index = PhraseIndex(docs, items, width)
    runs = written(index.phrase_matches(), "phrase_matches")
    covered = runs.select(
        "doc_id", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("words") - 1)).alias("position")
    ).distinct()
    found = runs.join(index.item_ids, "item").groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids"))
    return covered.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")).join(found, "doc_id")


def contamination_report(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Every document with its word count and what :func:`contamination` found in it.

    Null texts have no words and are clean; with an empty benchmark every document is.
    Documents are told apart by ``doc_id``: repeated rows share one finding, and a document
    without id is reported clean. Other columns are not looked at.
    """
    hits = written(contamination(docs, items, width), "contaminated").withColumnRenamed("doc_id", "_doc")
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return docs.select("doc_id", count_matches(F.col("text"), WORD).alias("n_words")).join(
        hits, F.col("doc_id") == F.col("_doc"), "left"
    ).select(
        "doc_id", "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", ids), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
