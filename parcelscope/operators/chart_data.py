"""The reductions behind charts, computed on all rows and returned as small tables.

Drawing is left to the caller; what a histogram, box plot, trend line or density map
shows is computed here with aggregates, so nothing is sampled and nothing large is
brought to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import clean_float
from parcelscope.operators.profile import _join_on_keys, quantile_table
from parcelscope.operators.stats import pair_sums


def histogram_bins(n: int, lo: float, hi: float, iqr: float | None) -> int:
    """Bin count: the range over the smaller of the Sturges width (range / (log2 n + 1))
    and the Freedman–Diaconis width (2·IQR·n^(−1/3)); Sturges alone when the IQR is 0."""
    span = hi - lo
    if n <= 0 or span <= 0:
        return 1
    sturges = span / (math.log2(n) + 1.0)
    width = sturges
    if iqr and iqr > 0:
        width = min(sturges, 2.0 * iqr * n ** (-1.0 / 3.0))
    return max(1, math.ceil(span / width))


def histogram(df: DataFrame, column: str, hue: str | None = None, bins: int | None = None) -> DataFrame:
    """Equal-width counts over shared edges, per ``hue`` value if given.

    Edges are lo + i·(hi − lo)/b; a value is in the bin with lower ≤ x < upper and the
    maximum is in the last bin. One small action fetches n, min, max and the quartiles;
    the counting is one grouped aggregate.
    """
    x = clean_float(df, column).cast("double")
    stats = df.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    quart = quantile_table(df, [], column, (0.25, 0.75)).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    group_cols = [hue] if hue else []
    if not n:
        counts = "cast(null as int) bin", "cast(null as double) lower", "cast(null as double) upper", "0L n"
        return df.selectExpr(*group_cols, *counts).limit(0)
    iqr = quart["_q"][1] - quart["_q"][0]
    b = bins or histogram_bins(n, lo, hi, iqr)
    step = (hi - lo) / b
    lo_l, step_l = F.lit(float(lo)), F.lit(float(step))
    guess = F.floor((x - lo_l) / step_l).cast("int") + F.lit(1) if step > 0 else F.lit(1)
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(b))

    def lower(i):
        return lo_l + (i - F.lit(1)).cast("double") * step_l

    # Align with the edges as computed, so rounding never puts x outside [lower, upper).
    adjusted = (
        F.when((guess > 1) & (x < lower(guess)), guess - 1)
        .when((guess < b) & (x >= lower(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counted = (
        df.where(x.isNotNull())
        .withColumn("bin", adjusted.cast("int"))
        .groupBy(*group_cols, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.select(
        *group_cols,
        "bin",
        lower(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == b, F.lit(float(hi))).otherwise(lower(F.col("bin") + 1)).alias("upper"),
        F.col("n").cast("long").alias("n"),
    )


BOX_COLUMNS = ["n", "q1", "median", "q3", "lower_fence", "upper_fence", "whisker_low", "whisker_high", "n_low", "n_high"]


def box_summary_by_group(df: DataFrame, column: str, group: str | None = None, k: float = 1.5) -> DataFrame:
    """Quartiles, fences at k·IQR, whiskers (most extreme values inside the fences) and
    the counts beyond them, per ``group`` (null group dropped) or overall.

    Two aggregates: quartiles per group, then conditional minima, maxima and counts
    against each group's fences, joined back on the group key (one row per group).
    """
    x = clean_float(df, column).cast("double")
    src = df.where(F.col(group).isNotNull()) if group else df
    keys = [group] if group else []
    quart = quantile_table(src, keys, column, (0.25, 0.5, 0.75)).select(
        *keys,
        F.col("_n").alias("n"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    quart = quart.withColumn("lower_fence", F.col("q1") - F.lit(k) * iqr).withColumn(
        "upper_fence", F.col("q3") + F.lit(k) * iqr
    )
    fences = quart.select(*keys, "lower_fence", "upper_fence")
    if keys:
        joined = src.select(*keys, x.alias("_x")).join(fences, on=keys, how="inner")
    else:
        lf, uf = fences.first()
        joined = src.select(x.alias("_x")).select(
            "_x", F.lit(lf).alias("lower_fence"), F.lit(uf).alias("upper_fence")
        )
    xv = F.col("_x")
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(xv >= F.col("lower_fence"), xv)).alias("whisker_low"),
        F.max(F.when(xv <= F.col("upper_fence"), xv)).alias("whisker_high"),
        F.count_if(xv < F.col("lower_fence")).alias("n_low"),
        F.count_if(xv > F.col("upper_fence")).alias("n_high"),
    )
    if keys:
        out = quart.join(whiskers, on=keys, how="left")
    else:
        w = whiskers.first()
        out = quart.select(
            "*",
            F.lit(w["whisker_low"]).cast("double").alias("whisker_low"),
            F.lit(w["whisker_high"]).cast("double").alias("whisker_high"),
            F.lit(w["n_low"]).cast("long").alias("n_low"),
            F.lit(w["n_high"]).cast("long").alias("n_high"),
        )
    return out.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        *[F.col(c).cast("double").alias(c) for c in BOX_COLUMNS[1:8]],
        F.coalesce(F.col("n_low"), F.lit(0)).cast("long").alias("n_low"),
        F.coalesce(F.col("n_high"), F.lit(0)).cast("long").alias("n_high"),
    )


def pairwise_trend(df: DataFrame, x_columns: Sequence[str], y_columns: Sequence[str]) -> DataFrame:
    """Least-squares line y = intercept + slope·x for every ordered pair over
    pairwise-complete rows. Constant x gives nulls; a self-pair is the identity line exactly."""
    sums = pair_sums(df, [(a, b) for a in x_columns for b in y_columns])
    same = F.col("x") == F.col("y")
    slope = F.when(F.col("sxx") > 0, F.when(same, 1.0).otherwise(F.col("sxy") / F.col("sxx")))
    intercept = F.when(same & slope.isNotNull(), 0.0).otherwise(F.col("ay") - slope * F.col("ax"))
    return sums.select(
        F.col("x").alias("x_column"), F.col("y").alias("y_column"), "n", slope.alias("slope"), intercept.alias("intercept")
    )


def category_measure_summary(df: DataFrame, category: str, measures: Sequence[str], z: float = 1.96) -> DataFrame:
    """Per non-null category and measure: n, mean, mean ∓ z·s/√n, exact quartiles.

    The measures are unpivoted so that each (category, measure) pair is its own group of
    one aggregate; the interval is analytic rather than bootstrapped.
    """
    stack = ", ".join(f"'{m}', cast({m} as double)" for m in measures)
    long = df.where(F.col(category).isNotNull()).selectExpr(
        category, f"stack({len(measures)}, {stack}) as (measure, value)"
    )
    v = F.nanvl(F.col("value"), F.lit(None).cast("double"))
    moments = long.groupBy(category, "measure").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")
    )
    q = quantile_table(long, [category, "measure"], "value", (0.25, 0.5, 0.75))
    agg = _join_on_keys(moments, q.drop("_n"), [category, "measure"], "left")
    half = F.lit(z) * F.col("sd") / F.sqrt(F.col("n").cast("double"))
    return agg.select(
        category,
        "measure",
        F.col("n").cast("long").alias("n"),
        "mean",
        (F.col("mean") - half).alias("ci_low"),
        (F.col("mean") + half).alias("ci_high"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def spatial_density(
    df: DataFrame, x: str, y: str, label: str | None = None, cell_units: float = 1e4, unit: float = 1e6
) -> DataFrame:
    """Counts per grid cell: the coordinates are turned into whole units (degrees ×
    ``unit``) and floored into cells ``cell_units`` wide. Rows with a missing coordinate
    are left out."""
    keys = [label] if label else []
    def cell(c: str):
        return F.floor(F.round(F.col(c) * F.lit(unit)) / F.lit(cell_units)).cast("long")
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y))
        .groupBy(*keys, cell(y).alias("lat_cell"), cell(x).alias("lon_cell"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
