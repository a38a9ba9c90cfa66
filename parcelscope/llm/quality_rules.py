"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents in which one signal exceeds a cutoff. The cutoffs of all rules
form one sequence per stratum and are switched on one after the other. After each step an
exact binomial test on the documents labelled good must show that at most the allowed share
of them is rejected by all cutoffs so far together; the first failed test ends the sequence.
So neither the share nor the error level is divided by the number of rules or cutoffs, only
the error level by the number of strata. Documents not labelled good set the order: cutoffs
that reject many bad documents and few others come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.storage import written
from parcelscope.llm.text import SPACED_WORD

# Signal -> cutoffs to test, strictest first.
CUTOFFS = {
    "symbol_share": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5],
    "capital_share": [0.1, 0.2, 0.3, 0.5, 0.7],
    "repeat_share": [0.1, 0.2, 0.3, 0.4],
    "dup_line_share": [0.1, 0.2, 0.3, 0.5, 0.7],
}


def _kept_chars(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def text_signals(df: DataFrame, text: Column, *keep: Column) -> DataFrame:
    """``keep`` and the counts and shares that the rules look at, null text as empty.

    ``n_repeat_words`` counts the words inside three-word windows that occur at least twice
    in the text: window hashes are sorted with their positions and compared with their
    neighbours. A share with an empty denominator is 0.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(SPACED_WORD))
    base = df.select(
        *keep,
        F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0)).alias("words"),
        lines.alias("lines"),
        _kept_chars(text, r"[\x20\x09-\x0D]+").alias("word_chars"),
        _kept_chars(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        _kept_chars(text, r"[^A-ZÀ-Þ]+").alias("n_capitals"),
    )
    kept = [c for c in base.columns if c not in ("words", "lines")]
    size = F.size("words")

    def window(i: Column) -> Column:
        words = (F.get("words", i + k) for k in range(3))
        return F.struct(F.xxhash64(*words).alias("hash"), i.alias("start"))

    starts = F.when(size >= 3, F.sequence(F.lit(0), size - 3)).otherwise(F.array().cast("array<int>"))
    base = base.select(
        *kept,
        size.cast("long").alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.transform(starts, window)).alias("windows"),
    )
    kept = [c for c in base.columns if c != "windows"]

    def has_twin(w: Column, k: Column) -> Column:
        before, after = F.get("windows", k - 1)["hash"], F.get("windows", k + 1)["hash"]
        return before.eqNullSafe(w["hash"]) | after.eqNullSafe(w["hash"])

    repeated = F.filter("windows", has_twin)
    base = base.select(*kept, F.transform(repeated, lambda w: w["start"]).alias("starts"))
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda i: F.array(i, i + 1, i + 2))))

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return (
        base.withColumn("n_repeat_words", F.size(covered).cast("long"))
        .drop("starts")
        .withColumn("symbol_share", share("n_symbols", "word_chars"))
        .withColumn("capital_share", share("n_capitals", "word_chars"))
        .withColumn("repeat_share", share("n_repeat_words", "n_words"))
        .withColumn("dup_line_share", share("n_dup_lines", "n_lines"))
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Bin(n, p), summed term by term with the terms kept as logarithms."""
    step = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))
    start = F.struct(first.alias("log_term"), F.exp(first).alias("sum"))

    def add(state: Column, j: Column) -> Column:
        log_term = state["log_term"] + step + F.log((n - j + 1) / j)
        return F.struct(log_term.alias("log_term"), (state["sum"] + F.exp(log_term)).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, start, add, lambda state: state["sum"])


def _rejection_counts(rows: DataFrame, cutoffs: dict[str, list[float]]) -> DataFrame:
    """``stratum``, the number of cutoffs exceeded per signal, and how many ``good``, ``bad``
    and ``other`` documents have these numbers: a table bounded by strata and cutoffs."""
    exceeded = [
        sum((F.coalesce(F.col(name) > c, F.lit(False)).cast("int") for c in levels), F.lit(0)).alias(name)
        for name, levels in cutoffs.items()
    ]
    kinds = [F.count(F.when(F.col("kind") == kind, True)).alias(kind) for kind in ("good", "bad", "other")]
    return rows.select("stratum", "kind", *exceeded).groupBy("stratum", *cutoffs).agg(*kinds)


def certified_cutoffs(
    good: DataFrame, cutoffs: dict[str, list[float]] = CUTOFFS, max_rejected: float = 0.01, error: float = 0.05,
    others: DataFrame | None = None,
) -> DataFrame:
    """``stratum`` and one column per signal: the strictest certified cutoff, or null.

    ``good`` holds ``stratum`` (null is a stratum too) and the signals of documents labelled
    good; a null signal exceeds no cutoff. With confidence 1 - ``error``, over all strata at
    once, the rules together reject at most ``max_rejected`` of a stratum's good documents. A
    stratum with fewer than log(``error`` / strata) / log(1 - ``max_rejected``) of them gets no
    cutoffs. ``others`` holds further documents with a flag ``bad`` and orders the tests only.
    """
    rows = good.select("stratum", *cutoffs, F.lit("good").alias("kind"))
    if others is not None:
        kind = F.when(F.col("bad"), "bad").otherwise("other")
        rows = rows.unionByName(others.select("stratum", *cutoffs, kind.alias("kind")))
    counts = written(_rejection_counts(rows, cutoffs), "rejection_counts")
    totals = counts.groupBy("stratum").agg(F.sum("good").alias("n"))
    # A stratum that is too small even on its own is not tested and takes no part of the error.
    totals = written(totals.where(F.pow(F.lit(1 - max_rejected), "n") <= error), "tested_strata")
    strata = max(totals.count(), 1)

    steps = F.array(*(
        F.struct(F.lit(name).alias("rule"), F.lit(i).alias("level"), F.lit(float(c)).alias("cutoff"),
                 (F.col(name) > i).alias("rejected"))
        for name, levels in cutoffs.items() for i, c in enumerate(levels)
    ))
    pattern = F.struct(*cutoffs).alias("pattern")
    cells = counts.select("stratum", pattern, "good", "bad", "other", F.inline(steps))
    caught, lost = (F.sum(F.when(F.col("rejected"), F.col(kind)).otherwise(0)) for kind in ("bad", "other"))
    # A milder cutoff is tested no later than the stricter ones of its rule. One that rejects
    # nothing comes before those that reject ten others for each bad document.
    stricter = Window.partitionBy("stratum", "rule").orderBy("level")
    order = Window.partitionBy("stratum").orderBy(F.desc("promise"), "lost", F.desc("level"), "rule")
    sequence = (
        cells.groupBy("stratum", "rule", "level", "cutoff").agg(caught.alias("caught"), lost.alias("lost"))
        .withColumn("promise", F.max((F.col("caught") + 0.1) / (F.col("caught") + F.col("lost") + 1)).over(stricter))
        .select(F.col("stratum").alias("_stratum"), "rule", "level", F.row_number().over(order).alias("step"))
    )
    same = F.col("stratum").eqNullSafe(F.col("_stratum"))
    placed = cells.join(sequence.withColumnsRenamed({"rule": "_rule", "level": "_level"}),
                        same & (F.col("rule") == F.col("_rule")) & (F.col("level") == F.col("_level")))
    # Documents count from the first step that rejects them.
    first = F.min(F.when(F.col("rejected"), F.col("step"))).over(Window.partitionBy("stratum", "pattern"))
    so_far = Window.partitionBy("stratum").orderBy("step")
    tested = (
        placed.withColumn("new", F.when(F.col("step") == first, F.col("good")).otherwise(0))
        .groupBy("stratum", "rule", "cutoff", "step").agg(F.sum("new").alias("new"))
        .withColumn("k", F.sum("new").over(so_far))
        .join(totals.withColumnRenamed("stratum", "_stratum"), same)
    )
    chance = binomial_cdf(F.col("k"), F.col("n"), max_rejected)
    passes = (F.col("k") < F.col("n") * max_rejected) & (chance <= error / strata)
    safe = tested.withColumn("passes", F.coalesce(passes, F.lit(False)))
    safe = safe.withColumn("safe", F.min("passes").over(so_far)).where("safe")
    return safe.groupBy("stratum").agg(
        *(F.min(F.when(F.col("rule") == name, F.col("cutoff"))).alias(f"max_{name}") for name in cutoffs)
    )


def fails_base() -> Column:
    """Under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def judged(signals: DataFrame, cutoffs: DataFrame, names: dict[str, list[float]] = CUTOFFS) -> DataFrame:
    """``signals`` with ``base_failed`` (see :func:`fails_base`) and ``kept`` (neither that nor
    above a certified cutoff of its stratum)."""
    limits = cutoffs.withColumnRenamed("stratum", "_stratum")
    above = F.lit(False)
    for name in names:
        above = above | F.coalesce(F.col(name) > F.col(f"max_{name}"), F.lit(False))
    return (
        signals.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
        .withColumn("base_failed", fails_base())
        .withColumn("kept", ~F.col("base_failed") & ~above)
        .drop("_stratum", *(f"max_{name}" for name in names))
    )


def label_cutoffs(signals: DataFrame, labels: DataFrame, max_rejected: float = 0.01) -> DataFrame:
    """Certified cutoffs for ``signals`` (``doc_id, stratum`` and what :func:`text_signals`
    gives). Documents that fail the base rule are no loss to the cutoffs."""
    quality = labels.groupBy(F.col("doc_id").alias("_doc")).agg(F.max("quality").alias("quality"))
    passing = (F.when(~fails_base(), F.col(name)).alias(name) for name in CUTOFFS)
    rows = signals.where("doc_id is not null").select("doc_id", "stratum", *passing)
    rows = rows.join(quality, F.col("doc_id") == F.col("_doc"), "left")
    is_good = F.coalesce(F.col("quality") == 1, F.lit(False))
    others = rows.where(~is_good).withColumn("bad", F.col("quality").isNotNull())
    return certified_cutoffs(rows.where(is_good), max_rejected=max_rejected, others=others)


def rule_report(docs: DataFrame, labels: DataFrame, max_rejected: float = 0.01) -> DataFrame:
    """Every document (``doc_id, text, lang``) with its signals and verdict; ``labels``
    (``doc_id, quality``) marks good documents with 1, and ``lang`` is the stratum.

    Null and empty texts fail the base rule. Without labels only the base rule rejects.
    """
    signals = written(
        text_signals(docs, F.col("text"), F.col("doc_id"), F.col("lang").alias("stratum")), "text_signals"
    )
    return judged(signals, label_cutoffs(signals, labels, max_rejected))
