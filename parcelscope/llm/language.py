"""Identify languages by fusing the text with what is known about its origin.

A byte-trigram model gives the likelihood of the text in each language. Three further
pieces of evidence come from grouped counts over all documents: how often a declared
language goes with each language of the text, the languages seen under an address suffix,
and those seen on a host. Host shares are smoothed towards their suffix's, and those
towards the overall ones, so a host with few documents follows its surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import written

GRAMS = 1 << 15
# Texts are read in pieces of this many bytes to bound memory.
PIECE = 1 << 20
UNKNOWN = "und"


def gram_codes(text: str | None) -> Iterator[np.ndarray]:
    """Hashed codes of the overlapping byte trigrams of the lower-cased text."""
    raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)
    for start in range(0, max(len(raw) - 2, 0), PIECE):
        b = raw[start : start + PIECE + 2].astype(np.int32)
        yield (b[:-2] * 7919 + b[1:-1] * 131 + b[2:]) & (GRAMS - 1)


def gram_model(docs: DataFrame, text: Column, declared: Column, languages: Sequence[str]) -> np.ndarray:
    """Log probability of each trigram code per language (rows), from all documents that
    declare one of ``languages``; a last row spreads its probability evenly."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(languages), GRAMS), dtype=np.int64)
        for batch in batches:
            for text, k in zip(batch["text"], batch["language"]):
                for codes in gram_codes(text):
                    totals[k] += np.bincount(codes, minlength=GRAMS)
        language, gram = np.nonzero(totals)
        yield pd.DataFrame({"language": language, "gram": gram, "n": totals[language, gram]})

    known = F.array(*(F.lit(x) for x in languages))
    rows = docs.select(text.alias("text"), (F.array_position(known, declared) - 1).cast("int").alias("language"))
    counts = rows.where("language >= 0").mapInPandas(count, "language long, gram long, n long")
    # At most len(languages) x GRAMS rows.
    summed = counts.groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((len(languages) + 1, GRAMS), 0.5)
    table[summed["language"].to_numpy(int), summed["gram"].to_numpy(int)] += summed["n"].to_numpy(float)
    return np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def text_likelihoods(text: Column, model: np.ndarray) -> Column:
    """Log likelihood of the text per language, the even row last. Trigrams overlap, so each
    counts a third. Texts under three bytes give zeros."""
    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        sums = [sum((model[:, codes].sum(axis=1, dtype=float) for codes in gram_codes(t)), np.zeros(len(model)))
                for t in texts]
        return pd.Series([s / 3 for s in sums])

    return likelihoods(text)


def identified(
    docs: DataFrame, key: str, text: Column, languages: Sequence[str],
    declared: Column | None = None, suffix: Column | None = None, host: Column | None = None,
    smoothing: float = 20.0,
) -> DataFrame:
    """``key, language, confidence, accepted`` for every row of ``docs``.

    ``declared`` is the markup's language, ``suffix`` the end of the address, ``host`` the
    site; any may be absent or null, which is then evidence shared by the rows without it.
    Texts without a letter, null ones included, and texts that fit no language are ``und``
    and not accepted. With no declared language anywhere the text says nothing.
    """
    none = F.lit(None).cast("string")
    declared, suffix, host = (none if c is None else c for c in (declared, suffix, host))
    model = gram_model(docs, text, declared, languages)
    known = [F.lit(x) for x in languages]
    rows = docs.select(
        key, text_likelihoods(text, model).alias("fit"),
        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
        F.when(declared.isin(*languages), declared).otherwise("").alias("declared"),
        F.coalesce(suffix, F.lit("")).alias("suffix"), F.coalesce(host, F.lit("")).alias("host"),
    )
    rows = rows.withColumn("best", (F.array_position("fit", F.array_max("fit")) - 1).cast("int"))
    rows = written(rows, "text_likelihoods")

    n = len(languages)
    seen = [F.sum((F.col("best") == i).cast("double")).alias(f"n{i}") for i in range(n)]
    usable = rows.where(F.col("lettered") & (F.col("best") < n))
    by_host = written(usable.groupBy("declared", "suffix", "host").agg(*seen), "language_counts")

    def counts(*by: str) -> DataFrame:
        sums = by_host.groupBy(*by).agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(n)))
        return sums.select(*by, F.array(*(F.col(f"n{i}") for i in range(n))).alias("_".join(["seen", *by])))

    overall = by_host.agg(*(F.sum(f"n{i}") for i in range(n))).first()
    overall = np.array([x or 0.0 for x in overall]) + 1
    base = F.array(*(F.lit(float(x)) for x in overall / overall.sum()))

    rows = (
        rows.join(counts("declared"), "declared", "left")
        .join(counts("suffix"), "suffix", "left")
        .join(counts("suffix", "host"), ["suffix", "host"], "left")
    )

    def others(column: str, i: int) -> Column:
        """Documents of the group seen in language i, this one left out."""
        own = (F.col("lettered") & (F.col("best") == i)).cast("double")
        return F.greatest(F.coalesce(F.get(column, F.lit(i)), F.lit(0.0)) - own, F.lit(0.0))

    def share(column: str, i: int, towards: Column) -> Column:
        total = sum((others(column, j) for j in range(n)), F.lit(0.0))
        return (others(column, i) + towards * smoothing) / (total + smoothing)

    scores = []
    for i in range(n):
        near = share("seen_suffix_host", i, share("seen_suffix", i, base[i]))
        markup = share("seen_declared", i, base[i]) / base[i]
        scores.append(F.get("fit", F.lit(i)) + F.log(near) + F.log(markup))
    scores.append(F.get("fit", F.lit(n)) + F.log(F.lit(0.001)))
    rows = rows.select(key, "lettered", F.array(*scores).alias("scores"))
    rows = rows.withColumn("top", F.array_max("scores"))
    weight = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("top")))
    at = F.array_position("scores", F.col("top")).cast("int")
    language = F.when(F.col("lettered"), F.get(F.array(*known, F.lit(UNKNOWN)), at - 1)).otherwise(UNKNOWN)
    return rows.select(
        key, language.alias("language"), F.when(F.col("lettered"), 1 / weight).otherwise(0.0).alias("confidence"),
    ).withColumn("accepted", F.col("language") != UNKNOWN)
