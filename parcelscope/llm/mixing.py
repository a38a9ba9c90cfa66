"""Mix sources to target weights by repeating and thinning whole documents.

Words are totalled per source; each source's target is its weighted share of all words,
limited to ``max_repeat`` times what it has. The repetition rate target / size then gives
every document floor(rate) copies, plus one more where a seeded hash of its id falls
below the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.ordering import with_positions
from parcelscope.llm.storage import written


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeat: int = 3) -> DataFrame:
    """``source, source_size, target`` from ``sizes`` (source, size) and ``weights``
    (source, weight), a null source being a source of its own.

    All words are shared by weight. A source whose share exceeds ``max_repeat`` times its
    size stays at that limit and the excess is shared again, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.withColumnRenamed("source", "_source")
    per_source = written(
        totals.join(w, F.col("source").eqNullSafe(F.col("_source"))).select(
            "source", "source_size", "weight", (F.col("source_size") * max_repeat).alias("most")
        ),
        "source_sizes",
    )
    level, limited = 0.0, -1
    while True:
        free = F.col("most") >= F.col("weight") * F.lit(level)
        row = per_source.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(~free, F.col("most"))).alias("fixed"),
            F.sum(F.when(free, F.col("weight"))).alias("weight"),
            F.count(F.when(~free, 1)).alias("limited"),
        ).first()
        if row["limited"] == limited or not row["weight"]:
            break
        limited = row["limited"]
        level = ((row["all"] or 0) - (row["fixed"] or 0)) / row["weight"]
    target = F.least(F.col("weight") * F.lit(level), F.col("most").cast("double"))
    return per_source.select("source", "source_size", target.alias("target"))


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, … ``cycle``, repeating, for the distinct ``source`` values in code
    point order, null last."""
    ranked = with_positions(
        sources.select("source").distinct(), [F.col("source").asc_nulls_last()], "_rank", "_sources"
    )
    return ranked.select("source", (F.col("_rank") % cycle + 1).alias("weight"))


def copies(rate: Column, key: Column, seed: int) -> Column:
    """floor(rate), plus 1 with a probability of the rate's fraction, decided by a hash of
    ``seed`` and ``key``: the same on every run and in every partition."""
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) / F.lit(float(1 << 52))
    whole = F.floor(rate)
    return (whole + F.when(draw < rate - whole, 1).otherwise(0)).cast("long")


def mixed(
    df: DataFrame, source: Column, size: Column, key: Column,
    weights: DataFrame | None = None, max_repeat: int = 3, seed: int = 17,
) -> DataFrame:
    """Every row of ``df`` as struct ``row``, with ``size``, ``source_size``, ``target`` and
    ``copies``, how often the mix takes it.

    Without ``weights`` they cycle through 1, 2, 3. Null and empty texts have size 0; a
    source of such texts alone has target 0 and gives no copies. Rows with equal keys
    share one decision. An empty frame gives an empty result.
    """
    rows = df.select(F.struct("*").alias("row"), source.alias("source"), size.alias("size"), key.alias("key"))
    sizes = rows.select("source", "size")
    if weights is None:
        weights = cycled_weights(sizes)
    targets = source_targets(sizes, weights, max_repeat).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "size", "source_size", "target", copies(rate, F.col("key"), seed).alias("copies")
    )


def emitted(mix: DataFrame) -> DataFrame:
    """The mixed corpus: each row of :func:`mixed` repeated ``copies`` times."""
    return mix.where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))
    ).select("row.*")
