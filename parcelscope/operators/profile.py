"""Profiling aggregates: summaries, quantiles, fences, rates, shares and crosstabs.

Every operator is one aggregate (partial per partition, merged after one shuffle) so
that a column or a level never costs its own job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import clean_float, is_numeric
from parcelscope.session import run_dir

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(x: Column, probs: Sequence[float] = QUARTILES) -> Column:
    """Exact quantiles interpolating linearly at 0-based position p·(n − 1).

    Spark's ``percentile`` keeps a count per distinct value of the group; use
    :func:`approx_quantiles` where one group has too many distinct values for a task.
    """
    return F.percentile(x, F.array(*[F.lit(float(p)) for p in probs]))


def approx_quantiles(x: Column, probs: Sequence[float] = QUARTILES, accuracy: int = 10000) -> Column:
    """Quantiles from a mergeable sketch, rank error at most n / ``accuracy``; memory per
    group is bounded by the accuracy, not by the group size."""
    return F.percentile_approx(x, [float(p) for p in probs], accuracy)


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating null keys as equal (a null group is a group); with no
    keys, ``right`` is a single row and is attached to every left row."""
    if not keys:
        return left.join(right, how=how, on=F.lit(True))
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, on=cond, how=how).drop(*[f"_rk_{k}" for k in keys])


def grouped_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float] = QUARTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys`` without holding a group in one task.

    Result: ``keys``, ``_n`` (non-missing values) and ``_q`` (quantiles in ``probs`` order,
    interpolating linearly at 0-based position p·(n − 1); null for an empty group).

    1. One aggregate per group: the count and, from a mergeable sketch whose rank error is
       at most n/``accuracy``, a bracket ``lo`` ≤ target ≤ ``hi`` around each target rank.
    2. One aggregate counts, per target, the values below ``lo``, equal to ``lo`` and equal
       to ``hi``. Tied values are only counted, so a value repeated by a third of the group
       never travels as a candidate.
    3. Only values strictly inside a bracket (at most about 8n/``accuracy`` per target) are
       ranked by a window; the rank of every value of the group is then known, and the two
       values around each target are interpolated. A target outside its bracket (the
       sketch's bound makes this impossible, but it is checked) is recomputed with Spark's
       ``percentile``.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    m = len(probs)
    margin = 3.0 / accuracy
    x = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    projected = df.select(*keys, x.alias("_x"))
    base = projected.where(F.col("_x").isNotNull())
    bracket_probs = []
    for p in probs:
        bracket_probs += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = projected.groupBy(*keys).agg(
        F.count("_x").alias("_n"),
        F.percentile_approx("_x", bracket_probs, accuracy).alias("_b"),
        F.min("_x").alias("_min"), F.max("_x").alias("_max"),
    )
    # The sketches are made once. Read back, the brackets have a known size, so few groups
    # travel to the values instead of the values being shuffled to their group.
    path = run_dir(df.sparkSession, "quantile_brackets")
    stats.write.parquet(path)
    stats = df.sparkSession.read.schema(stats.schema).parquet(path)
    # In a small group the margin is less than two ranks: its whole range is the bracket.
    small = F.col("_n") * margin < 2
    # One row per group: targets, brackets and interpolation weights.
    targets = stats.where(F.col("_n") > 0).select(
        *keys,
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.floor(F.lit(p) * (F.col("_n") - 1)).cast("long").alias("klo"),
                F.ceil(F.lit(p) * (F.col("_n") - 1)).cast("long").alias("khi"),
                (F.lit(p) * (F.col("_n") - 1) - F.floor(F.lit(p) * (F.col("_n") - 1))).alias("frac"),
                F.when(small, F.col("_min")).otherwise(F.col("_b")[2 * i]).alias("lo"),
                F.when(small, F.col("_max")).otherwise(F.col("_b")[2 * i + 1]).alias("hi"),
            ).alias(f"_t{i}")
            for i, p in enumerate(probs)
        ],
    )
    joined = _join_on_keys(base, targets, keys, "inner")
    # Per group and target: values below lo, equal to lo, and equal to a hi above lo.
    counts = joined.groupBy(*keys).agg(
        *[
            agg
            for i in range(m)
            for agg in (
                F.count_if(F.col("_x") < F.col(f"_t{i}.lo")).alias(f"_below{i}"),
                F.count_if(F.col("_x") == F.col(f"_t{i}.lo")).alias(f"_eqlo{i}"),
                F.count_if(
                    (F.col("_x") == F.col(f"_t{i}.hi")) & (F.col(f"_t{i}.hi") > F.col(f"_t{i}.lo"))
                ).alias(f"_eqhi{i}"),
            )
        ]
    )
    per_target = _join_on_keys(targets, counts, keys, "inner").select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.col(f"_t{i}.i").alias("i"),
                        F.col(f"_t{i}.klo").alias("klo"),
                        F.col(f"_t{i}.khi").alias("khi"),
                        F.col(f"_t{i}.frac").alias("frac"),
                        F.col(f"_t{i}.lo").alias("lo"),
                        F.col(f"_t{i}.hi").alias("hi"),
                        F.col(f"_below{i}").alias("below"),
                        F.col(f"_eqlo{i}").alias("eqlo"),
                        F.col(f"_eqhi{i}").alias("eqhi"),
                    )
                    for i in range(m)
                ]
            )
        ).alias("_t"),
    ).select(*keys, "_t.*")
    # Values strictly inside a bracket, ranked within their group and target.
    inside_any = reduce(or_, ((F.col("_x") > F.col(f"_t{i}.lo")) & (F.col("_x") < F.col(f"_t{i}.hi")) for i in range(m)))
    cands = joined.where(inside_any).select(
        *keys,
        "_x",
        F.explode(
            F.filter(
                F.array(*[F.col(f"_t{i}") for i in range(m)]),
                lambda t: (F.col("_x") > t["lo"]) & (F.col("_x") < t["hi"]),
            )
        ).alias("_t"),
    ).select(*keys, "_x", F.col("_t.i").alias("i"))
    within = Window.partitionBy(*keys, "i").orderBy("_x")
    ranked = cands.withColumn("_rn", F.row_number().over(within))
    ranked = _join_on_keys(ranked, per_target, keys + ["i"], "inner")
    pos = F.col("below") + F.col("eqlo") + F.col("_rn") - 1
    inside = ranked.groupBy(*keys, "i").agg(
        F.count(F.lit(1)).alias("_nin"),
        F.max(F.when(pos == F.col("klo"), F.col("_x"))).alias("_vlo"),
        F.max(F.when(pos == F.col("khi"), F.col("_x"))).alias("_vhi"),
    )
    resolved = _join_on_keys(per_target, inside, keys + ["i"], "left")
    n_in = F.coalesce(F.col("_nin"), F.lit(0))

    def value_at(k: str, interior: str) -> Column:
        start_in = F.col("below") + F.col("eqlo")
        return (
            F.when(F.col(k) < F.col("below"), F.lit(None).cast("double"))
            .when(F.col(k) < start_in, F.col("lo"))
            .when(F.col(k) < start_in + n_in, F.col(interior))
            .when(F.col(k) < start_in + n_in + F.col("eqhi"), F.col("hi"))
        )

    vlo, vhi = value_at("klo", "_vlo"), value_at("khi", "_vhi")
    per_value = resolved.select(*keys, "i", (vlo + F.col("frac") * (vhi - vlo)).alias("_qv"))
    assembled = per_value.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("i", "_qv"))).alias("_qs"),
        F.count_if(F.col("_qv").isNull()).alias("_missed"),
    )
    result = _join_on_keys(stats.select(*keys, "_n"), assembled, keys, "left")
    complete = (F.size("_qs") == m) & (F.col("_missed") == 0)
    out = result.select(
        *keys,
        "_n",
        F.when(complete, F.transform("_qs", lambda s: s["_qv"])).alias("_q"),
        complete.alias("_ok"),
    )
    return _recompute_misses(out, base, keys, probs)


def _recompute_misses(out: DataFrame, base: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    """Groups with values whose bracketed search came back incomplete get Spark's exact
    ``percentile``; groups with no values keep a null result."""
    good = out.where(F.col("_ok") | (F.col("_n") == 0)).drop("_ok")
    bad_keys = out.where(~F.col("_ok") & (F.col("_n") > 0)).select(*keys, "_n")
    # Hardly ever any: the values need not move to find that out.
    redo_src = _join_on_keys(base, F.broadcast(bad_keys.select(*keys, F.lit(1).alias("_redo"))), keys, "left_semi")
    redo = redo_src.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), exact_quantiles(F.col("_x"), probs).alias("_q")
    ).where(F.col("_n") > 0)
    return good.unionByName(redo)


def quantile_table(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float] = QUARTILES
) -> DataFrame:
    """``keys``, ``_n`` and exact quantiles ``_q`` per group."""
    return grouped_exact_quantiles(df, list(keys), value, probs)


SUMMARY_COLUMNS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per numeric column: ``column_name`` and the summary statistics.

    The columns are unpivoted to ``(column_name, value)`` and summarised per column name.
    NaN counts as missing.
    """
    columns = list(columns or numeric_columns(df))
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, value)")
    return describe_by_group(long, "column_name", "value", drop_null_groups=False)


def describe_by_group(
    df: DataFrame, group: str, value: str, drop_null_groups: bool = True
) -> DataFrame:
    """Summary statistics of ``value`` per ``group`` level (null group dropped by default).

    The per-group moments are joined with the bracketed exact quantiles, so a group holding a third of the rows is never gathered
    into one task.
    """
    src = df.where(F.col(group).isNotNull()) if drop_null_groups else df
    x = clean_float(df, value).cast("double")
    moments = src.groupBy(group).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).cast("double").alias("min"), F.max(x).cast("double").alias("max"),
    )
    q = grouped_exact_quantiles(src, [group], value)
    joined = _join_on_keys(moments, q, [group], "left")
    return joined.select(
        group,
        F.col("count").cast("long").alias("count"),
        "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max",
    )


def iqr_fences(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """One row: ``q1``, ``q3``, ``iqr``, ``lower`` = q1 − k·iqr, ``upper`` = q3 + k·iqr."""
    q = quantile_table(df, [], column, (0.25, 0.75))
    return (
        q.select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower", F.col("q1") - F.lit(k) * F.col("iqr"))
        .withColumn("upper", F.col("q3") + F.lit(k) * F.col("iqr"))
    )


def fit_fences(df: DataFrame, column: str, k: float = 1.5) -> tuple[float, float]:
    """The ``(lower, upper)`` fences as numbers, to flag other frames with."""
    row = iqr_fences(df, column, k).first()
    return row["lower"], row["upper"]


def flag_rate(df: DataFrame, flag: str) -> DataFrame:
    """One row: ``n`` rows and the share of them where ``flag`` is true."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(flag).cast("int").cast("double")).alias(f"{flag}_share"),
    )


def flag_rate_by_group(df: DataFrame, group: str, flag: str) -> DataFrame:
    """``n`` and share of true ``flag`` per non-null ``group`` level."""
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col(flag).cast("int").cast("double")).alias(f"{flag}_share"),
        )
    )


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Per non-null value: ``n``, ``share`` of non-null rows and ``position`` (largest
    first, ties by value). The grand total comes from a window over the small grouped
    result, not from a second pass over the rows."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    order = Window.orderBy(F.col("n").desc(), F.col(column).asc())
    return counts.select(
        column,
        "n",
        (F.col("n").cast("double") / total.cast("double")).alias("share"),
        F.row_number().over(order).cast("int").alias("position"),
    )


def value_counts_by_group(df: DataFrame, group: str, column: str) -> DataFrame:
    """Rows per observed pair of non-null ``group`` and non-null ``column``."""
    return (
        df.where(F.col(group).isNotNull() & F.col(column).isNotNull())
        .groupBy(group, column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def value_shares_by_group(df: DataFrame, group: str, column: str) -> DataFrame:
    """Share of each value within its group: pair counts over the group total.

    The window runs over the grouped counts, one partition per group level, which holds
    as many rows as the group has distinct values.
    """
    counts = value_counts_by_group(df, group, column)
    total = F.sum("n").over(Window.partitionBy(group))
    return counts.withColumn("share", F.col("n").cast("double") / total.cast("double"))


def crosstab(df: DataFrame, row: str, col: str, row_levels: Sequence, col_levels: Sequence) -> DataFrame:
    """Counts for every pair of declared levels, zero cells included: ``(row, col, n)``.

    Observed pairs are counted in one aggregate; the grid of declared levels is a fixed
    literal array, exploded on the aggregated (small) side, so missing pairs become 0.
    """
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("_n"))
    grid = df.sparkSession.range(1).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias(row), F.lit(c).alias(col))
                    for r in row_levels
                    for c in col_levels
                ]
            )
        ).alias("_cell")
    ).select(f"_cell.{row}", f"_cell.{col}")
    joined = grid.join(
        counts,
        on=[grid[row].eqNullSafe(counts[row]), grid[col].eqNullSafe(counts[col])],
        how="left",
    )
    return joined.select(
        grid[row].alias(row), grid[col].alias(col), F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n")
    )


def distinct_levels(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` with their row counts, null being one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def complement_means(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per non-null level: ``n``, the level's mean, and ``n_rest`` / ``mean_rest`` over all
    other rows, null-level rows included.

    One grouped aggregate with a grand total (``rollup``): the rest is total minus level,
    so no level is filtered or scanned separately.
    """
    x = clean_float(df, value)
    agg = df.rollup(group).agg(
        F.grouping_id().alias("_gid"),
        F.count(x).alias("_n"),
        F.sum(x).alias("_s"),
    )
    # The grouped result is small (one row per level plus the total), so the total is
    # spread to every level with a window over it rather than a join.
    everything = Window.partitionBy(F.lit(0))
    with_total = agg.select(
        "*",
        F.max(F.when(F.col("_gid") == 1, F.col("_n"))).over(everything).alias("_tn"),
        F.max(F.when(F.col("_gid") == 1, F.col("_s"))).over(everything).alias("_ts"),
    )
    levels = with_total.where((F.col("_gid") == 0) & F.col(group).isNotNull())
    n_rest = F.col("_tn") - F.col("_n")
    return levels.select(
        group,
        F.col("_n").alias("n"),
        F.try_divide(F.col("_s"), F.col("_n").cast("double")).alias("mean"),
        n_rest.alias("n_rest"),
        F.try_divide(F.col("_ts") - F.col("_s"), n_rest.cast("double")).alias("mean_rest"),
    )
