"""Ordering, exact-size sampling and reproducible splits without a one-task window.

A global position needs a total order, and ``row_number()`` over an unpartitioned window
would pull every row into one task. Instead rows get a bucket that is monotone in the
order (a hash prefix, or a range from approximate quantiles); bucket sizes are counted in
one aggregate; a running sum over the few bucket rows gives each bucket's offset; and
``row_number()`` runs within each bucket only. The offset table has one row per bucket
and the bucket count is bounded by construction, so it is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType, TimestampType

MAX_BUCKETS = 65536


def number_by_bucket(
    df: DataFrame, bucket: Column, order: Sequence[Column], name: str = "position",
    counts: Sequence[tuple] | None = None,
) -> DataFrame:
    """Add ``name`` (1-based global position by ``bucket`` then ``order``) and ``_rows``.

    ``bucket`` is any orderable column (a number or a struct of numbers) with at most
    :data:`MAX_BUCKETS` distinct values, and ordering by it first must agree with ``order``.
    ``counts``, the ``(bucket, rows)`` pairs where the caller has already counted them
    (buckets of non-null numbers), saves counting again.
    """
    d = df.withColumn("_bucket", bucket)
    if counts is None:
        counted = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bn"))
        running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counted.select(
            "_bucket",
            F.coalesce(F.sum("_bn").over(running), F.lit(0)).alias("_start"),
            F.sum("_bn").over(Window.partitionBy(F.lit(0))).alias("_rows"),
        )
    else:
        total, start, rows = sum(n for _, n in counts), 0, []
        for b, n in sorted(counts, key=lambda c: tuple(c[0])):
            rows.append((b, start, total))
            start += n
        schema = StructType([
            StructField("_bucket", d.schema["_bucket"].dataType),
            StructField("_start", LongType()),
            StructField("_rows", LongType()),
        ])
        offsets = d.sparkSession.createDataFrame(rows, schema)
    within = Window.partitionBy("_bucket").orderBy(*order)
    # One row per bucket, at most MAX_BUCKETS rows: a proven size bound.
    return (
        d.join(F.broadcast(offsets), on="_bucket", how="inner")
        .withColumn(name, F.col("_start") + F.row_number().over(within))
        .drop("_bucket", "_start")
    )


def hash_order_key(key: Column, seed: int, mix: Column) -> Column:
    """h = ((key + seed) · 2654435761 + mix) mod 2^32, non-negative.

    2654435761 is the golden-ratio multiplier of Knuth's multiplicative hashing; it
    spreads consecutive keys over the 32-bit range.
    """
    low = F.pmod(key + F.lit(seed), F.lit(4294967296))
    # The product modulo 2^32 from two 16-bit halves, so that it never overflows.
    upper = F.pmod(F.shiftright(low, 16) * F.lit(2654435761), F.lit(65536)) * F.lit(65536)
    return F.pmod(upper + F.pmod(low, F.lit(65536)) * F.lit(2654435761) + mix, F.lit(4294967296))


def three_way_sizes(n: int, first: float = 0.8, second: float = 0.7) -> tuple[int, int]:
    """``(train_rows, train_plus_validate_rows)``: m = floor(first·n), train =
    floor(second·m), both floored in double arithmetic."""
    m = math.floor(n * first)
    return math.floor(m * second), m


def _cut(df: DataFrame, order: Sequence[str], rank: int, blocks: Sequence[tuple[int, int]]) -> tuple[tuple, int, int]:
    """The values in ``order`` of the row at 1-based ``rank``, how many rows have exactly
    these values, and how many of them lie at or before ``rank``.

    The first of ``order`` is a 32-bit hash. ``blocks`` counts rows by its upper half; the
    lower half is then counted within one block, and the further columns for one hash.
    """
    def step(counts: Sequence[tuple], left: int) -> tuple[object, int, int]:
        for value, n in counts:
            if left <= n:
                return value, n, left
            left -= n
        raise ValueError("rank beyond the last row")

    block, _, left = step(blocks, rank)
    h = F.col(order[0])
    within = df.where(F.shiftright(h, 16) == block).groupBy(h.alias("h")).count().orderBy("h")
    value, _, left = step(within.collect(), left)
    # Few different rows share a 32-bit hash; copies are counted.
    rows = df.where(h == value).groupBy(*order).count().orderBy(*(F.col(c).asc_nulls_first() for c in order)).collect()
    return step([(tuple(row)[:-1], row[-1]) for row in rows], left)


def ordered_split(
    df: DataFrame,
    order_hash: Column,
    tie_breakers: Sequence[str],
    first: float = 0.8,
    second: float = 0.7,
    labels: tuple[str, str, str] = ("train", "validate", "test"),
    name: str = "subset",
) -> DataFrame:
    """Label rows ``train``/``validate``/``test`` by their place in the order of a 32-bit
    hash then ``tie_breakers``: the first floor(second·floor(first·n)) rows are train, the
    rest of the first floor(first·n) validate, the remainder test.

    The order values at the two cuts are found by counting, at most 65,536 counts at a time;
    then every row is labelled by comparing it with them, so rows are neither sorted nor
    shuffled. Only copies of a row that stand on both sides of a cut are numbered. The
    result depends on the row values alone, not on partitioning or input order.
    """
    d = df.withColumn("_h", order_hash.cast("long"))
    order = ["_h", *tie_breakers]
    blocks = d.groupBy(F.shiftright("_h", 16).alias("b")).count().orderBy("b").collect()
    place = F.struct(*order)
    ranks = three_way_sizes(sum(n for _, n in blocks), first, second)
    label = F.lit(labels[2])
    torn: dict[tuple, tuple[Column, int, int]] = {}
    for rank, lower in reversed(list(zip(ranks, labels))):
        if rank:
            values, copies, before = _cut(d, order, rank, blocks)
            at = F.struct(*(F.lit(v).cast(d.schema[c].dataType).alias(c) for v, c in zip(values, order)))
            label = F.when(place <= at, lower).otherwise(label)
            if before < copies:
                torn[values] = (place == at, rank - before, copies)
    labelled = d.withColumn(name, label)
    if torn:
        # Copies of one row on both sides of a cut: their positions decide.
        numbered, earlier, position = number_rows(d.where(_any(t[0] for t in torn.values())), order, "_pos"), 0, F.lit(0)
        for _, (here, start, copies) in sorted(torn.items(), key=lambda t: t[1][1]):
            position = F.when(here, F.col("_pos") + (start - earlier)).otherwise(position)
            earlier += copies
        by_position = F.when(position <= ranks[0], labels[0]).when(position <= ranks[1], labels[1]).otherwise(labels[2])
        numbered = numbered.withColumn(name, by_position).drop("_pos")
        labelled = labelled.where(~_any(t[0] for t in torn.values())).unionByName(numbered)
    return labelled.drop("_h")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _sortable_double(df: DataFrame, column: str) -> Column:
    """A double that is non-decreasing in ``column``'s order (dates as days, timestamps
    as microseconds); null stays null and NaN stays NaN."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(column)).cast("double")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    return F.col(column).cast("double")


def _range_bounds(df: DataFrame, x: Column, scope: Column, n_scope: int, rows_per_bucket: int, accuracy: int) -> list[float]:
    """Quantile bounds of ``x`` over the rows in ``scope``, about ``rows_per_bucket`` rows
    apart (one sketch aggregate; the few values come to the driver)."""
    buckets = max(1, min(MAX_BUCKETS // 4, math.ceil(n_scope / max(1, rows_per_bucket))))
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.where(scope).agg(
        F.percentile_approx(F.nanvl(x, F.lit(None).cast("double")), probs, max(accuracy, 4 * buckets)).alias("q")
    ).first()
    return [float(v) for v in (row["q"] or [])]


def _with_range_level(df: DataFrame, x: Column, scope: Column, bounds: Sequence[float], name: str) -> DataFrame:
    """Add ``name``: for rows in ``scope`` the range of ``x`` between ``bounds`` (binary
    search in the JVM with ``Bucketizer``); null is −1 (it sorts first), NaN the last
    range. Rows out of scope get 0."""
    values = sorted({float(v) for v in bounds if v is not None and math.isfinite(v)})
    if not values:
        bucket = F.when(x.isNull(), F.lit(-1.0)).otherwise(F.when(F.isnan(x), F.lit(1.0)).otherwise(F.lit(0.0)))
        return df.withColumn(name, F.when(scope, bucket).otherwise(F.lit(0.0)))
    splits = [float("-inf"), *values, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_rb_in", outputCol="_rb_out", handleInvalid="keep")
    out = bucketizer.transform(df.withColumn("_rb_in", F.coalesce(x, F.lit(float("-inf")))))
    bucket = F.when(x.isNull(), F.lit(-1.0)).otherwise(F.col("_rb_out"))
    return out.withColumn(name, F.when(scope, bucket).otherwise(F.lit(0.0))).drop("_rb_in", "_rb_out")


def _struct_literals(rows: Sequence[tuple], names: Sequence[str]) -> list[Column]:
    return [F.struct(*[F.lit(v).alias(k) for k, v in zip(names, r)]) for r in rows]


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str = "position",
    rows_per_bucket: int = 1_000_000,
    accuracy: int = 10000,
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based global position in ascending ``order`` (nulls first, NaN last), and
    the row count as ``total`` where given; rows equal in every order column are numbered
    in an arbitrary order.

    Rows are cut into buckets that are ranges of the order, then numbered within their
    bucket. No bucket holds much more than ``rows_per_bucket`` rows, however the values
    repeat. Per level (order column):

    1. quantile bounds of the column over the rows in scope give range buckets;
    2. one aggregate counts rows per bucket (at most :data:`MAX_BUCKETS` rows); if no
       bucket is oversized, the buckets are final;
    3. otherwise the rows of the oversized buckets only are grouped by the order prefix,
       and every prefix value repeated by more than ``rows_per_bucket`` rows (at most
       n / ``rows_per_bucket`` of them) gets a range of its own;
    4. the rows of those repeated prefixes are the scope of the next level, cut by the
       next column. Rows tied in every order column are spread by a hash of the row.

    Order columns are numbers, dates or timestamps; ranges are taken on their double
    image, which is exact for integers up to 2^53 in magnitude (ids, days, microseconds).
    """
    order = list(order)
    n = df.count()
    rpb = max(rows_per_bucket, math.ceil(n / (MAX_BUCKETS // 4)))
    d = df
    scope = F.lit(True)
    n_scope = n
    levels: list[str] = []
    heavy: list = []
    for i, c in enumerate(order):
        prefix = order[: i + 1]
        level = f"_lv{i}"
        x = _sortable_double(d, c)
        bounds = _range_bounds(d, x, scope, n_scope, rpb, accuracy)
        staged = _with_range_level(d, x, scope, bounds, level)
        bucket = F.struct(*[F.col(lv) for lv in [*levels, level]])
        # Rows per bucket of this level (at most MAX_BUCKETS rows reach the driver).
        sizes = [(r["_b"], r["_bn"]) for r in
                 staged.where(scope).groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_bn")).collect()]
        big = [b for b, bn in sizes if bn > 2 * rpb]
        heavy = []
        if big:
            in_big = bucket.isin(*_struct_literals([tuple(b) for b in big], [*levels, level]))
            heavy = (
                staged.where(scope & in_big).groupBy(*prefix).agg(F.count(F.lit(1)).alias("_hn"))
                .where(F.col("_hn") > F.lit(rpb)).collect()
            )
        levels.append(level)
        if not heavy:
            d = staged
            break
        keys = [tuple(r[k] for k in prefix) for r in heavy]
        probe = d.sparkSession.createDataFrame(keys, d.select(*prefix).schema)
        heavy_x = [r[0] for r in probe.select(_sortable_double(probe, c)).collect()]
        isolate = [v for hx in heavy_x if hx is not None and math.isfinite(hx) for v in (hx, math.nextafter(hx, math.inf))]
        d = _with_range_level(d, x, scope, [*bounds, *isolate], level)
        scope = F.struct(*[F.col(k) for k in prefix]).isin(*_struct_literals(keys, prefix))
        n_scope = sum(r["_hn"] for r in heavy)
    else:
        # Rows tied in every order column are interchangeable: spread them by a row hash.
        ties = max(2, math.ceil(max(r["_hn"] for r in heavy) / rpb))
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(ties))
        d = d.withColumn("_lv_hash", F.when(scope, spread).otherwise(F.lit(0)))
        levels.append("_lv_hash")
    bucket = F.struct(*[F.col(lv) for lv in levels])
    # When the first level is final, its counts cover every row and give the offsets.
    known = sizes if len(levels) == 1 else None
    numbered = number_by_bucket(d, bucket, [F.col(c).asc_nulls_first() for c in order], name, counts=known)
    numbered = numbered.withColumnRenamed("_rows", total) if total else numbered.drop("_rows")
    return numbered.drop(*levels)


def sample_n(df: DataFrame, size: int = 1000, seed: int = 0) -> DataFrame:
    """Exactly ``min(size, n)`` rows without replacement, reproducible by seed.

    Each row gets a 64-bit hash of the seed and its values; the ``size`` smallest are
    kept with a distributed top-k (each partition keeps its own ``size`` best, then one
    merge), so no full sort or shuffle of the rows happens. Identical rows hash alike
    and are interchangeable.
    """
    cols = [F.col(c) for c in df.columns]
    h = F.xxhash64(F.lit(seed), *cols)
    return (
        df.withColumn("_sample_key", h)
        .orderBy(F.col("_sample_key"), *[c.asc_nulls_first() for c in cols])
        .limit(size)
        .drop("_sample_key")
    )


def split_summary(df: DataFrame, subset: str = "subset", labels: Sequence[str] = ("train", "validate", "test")) -> DataFrame:
    """Rows and data columns (excluding ``subset``) per subset, every label present."""
    n_cols = len([c for c in df.columns if c != subset])
    counts = df.groupBy(subset).agg(F.count(F.lit(1)).alias("_n"))
    grid = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in labels])).alias(subset)
    )
    return grid.join(counts, on=subset, how="left").select(
        subset,
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("rows"),
        F.lit(n_cols).cast("int").alias("columns"),
    )
