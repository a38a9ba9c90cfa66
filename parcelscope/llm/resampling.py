"""Importance resampling of a corpus towards the word statistics of a target collection.

Every text is a bag of hashed features, its runs of one to three words. Comparing how often
the target and the corpus use each hash bucket gives one gain per bucket, held in an array;
a document's weight is the sum of the gains of its features. Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement in proportion to
their importance.

The cutoff is found without sorting the corpus. A quantile sketch proposes a bracket of
scores around it, exact counts outside the bracket prove or widen it, and only the rows
inside are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.ordering import with_positions
from parcelscope.llm.storage import written

BUCKETS = 10_000
LONGEST_RUN = 3
# ASCII characters other than digits and letters separate words.
SPACED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def word_list(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any characters beyond ASCII, A-Z lowered."""
    return (text or "").encode("utf-8", "replace").lower().translate(SPACED).split()


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of one to three words joined by single spaces: the CRC-32 of
    its bytes, continued from the shorter run before it, modulo the number of buckets."""
    runs = list(map(crc32, words))
    found = [runs]
    spaced = [b" " + word for word in words]
    for longer in range(1, LONGEST_RUN):
        runs = list(map(crc32, spaced[longer:], runs))
        found.append(runs)
    return np.fromiter((code for runs in found for code in runs), np.int64, sum(map(len, found))) % BUCKETS


def bucket_counts(texts: DataFrame, text: Column) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket; one total per partition is
    formed before anything is shuffled."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                total += np.bincount(feature_buckets(word_list(value)), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    partial = texts.select(text.alias("text")).mapInPandas(count, "bucket long, n long")
    # One row per bucket reaches the driver.
    rows = partial.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of each bucket's share in the target over its
    share in the corpus, one imagined feature added to every bucket; rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance_scores(
    docs: DataFrame, key: str, text: Column, target: DataFrame, target_text: Column, seed: int = 42
) -> DataFrame:
    """``key, n_words, n_features, weight, score`` for every row of ``docs``.

    ``score`` is the weight plus Gumbel noise from a hash of ``seed`` and the key. Null and
    wordless texts have no features and weight 0; rows with equal keys get equal noise, and
    a null key counts as an empty one. With an empty target, the rarer a feature is in the
    corpus, the more it weighs.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_list(value) for value in batch["text"]]
            buckets = [feature_buckets(w) for w in words]
            yield pd.DataFrame({
                "key": batch["key"],
                "n_words": [len(w) for w in words],
                "n_features": [len(b) for b in buckets],
                "weight": [int(gains[b].sum()) for b in buckets],
            })

    # As a string, a null key does not turn the others into floating-point numbers.
    rows = docs.select(F.col(key).cast("string").alias("key"), text.alias("text"))
    weighed = rows.mapInPandas(weigh, "key string, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce("key", F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    return weighed.select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "n_words", "n_features", "weight", (F.col("weight") + noise).alias("score")
    )


def score_bracket(scores: DataFrame, rows: int, wanted: int, accuracy: int = 10_000) -> tuple[int, int, int]:
    """``low, high, above``: scores between which the ``wanted``-th highest of ``rows`` scores
    lies, and the exact number of scores above ``high``.

    The sketch is off by at most ``rows`` / ``accuracy`` ranks. The bracket it proposes counts
    only if exact counts confirm it, and is widened until they do.
    """
    margin = 2 / accuracy
    while True:
        share = 1 - wanted / rows
        low, high = scores.agg(
            F.percentile_approx("score", [max(0.0, share - margin), min(1.0, share + margin)], accuracy)
        ).first()[0]
        above, below = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") < low)).first()
        if above <= wanted <= rows - below:
            return low, high, above
        margin *= 4


def with_ranks(scored: DataFrame, key: str, eligible: Column, percent: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3, … for the ``percent`` of the eligible rows (rounded down) that
    score highest, null for all others. Ties go to the smaller key, a null key last."""
    scored = written(scored.withColumn("_eligible", F.coalesce(eligible, F.lit(False))), "importance_scores")
    able, unable = scored.where("_eligible"), scored.where("not _eligible")
    rows = able.count()
    wanted = rows * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.drop("_eligible").select("*", unranked)
    low, high, above = score_bracket(able, rows, wanted)
    order = [F.col("score").desc(), F.col(key).asc_nulls_last()]
    inside = with_positions(able.where(F.col("score").between(low, high)), order, "_at", "_n").drop("_n")
    inside = written(inside, "bracket")
    taken = F.col("_at") < wanted - above
    drawn = able.where(F.col("score") > high).union(inside.where(taken).drop("_at"))
    ranked = with_positions(drawn, order, "rank", "_n").withColumn("rank", F.col("rank") + 1)
    rest = unable.union(able.where(F.col("score") < low)).union(inside.where(~taken).drop("_at"))
    return ranked.drop("_n", "_eligible").unionByName(rest.drop("_eligible").select("*", unranked))
