"""Hypothesis tests as one distributed aggregate to sufficient statistics each.

The p-values are computed on the few result rows with the expressions of
:mod:`parcelscope.functions.distributions`. An undefined statistic (too few values, zero
variance) is null and never rejects.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import clean_float
from parcelscope.functions.distributions import chi2_upper_p, t_two_sided_p, t_two_sided_p_from_r

TTEST_COLUMNS = ["category_column", "category_value", "measure", "n", "t_stat", "p_value", "reject_null"]


def pair_sums(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per pair of columns ``x`` and ``y``, in the order given (``pair`` from 0): ``n`` rows that
    have both, their means ``ax``, ``ay`` and centred sums ``sxx``, ``syy``, ``sxy``.

    Every row is spread over the pairs, so the aggregate stays as small as that of a single
    pair; the sums of all pairs side by side are too many for Spark to compile.
    """
    columns = list(dict.fromkeys(c for pair in pairs for c in pair))
    values = df.select(F.array(*(clean_float(df, c).cast("double") for c in columns)).alias("_v"))
    places = F.array(*(F.struct(F.lit(columns.index(a)).alias("x"), F.lit(columns.index(b)).alias("y")) for a, b in pairs))
    spread = values.select("_v", F.posexplode(places).alias("pair", "_at"))
    x, y = F.get("_v", F.col("_at.x")), F.get("_v", F.col("_at.y"))
    found = spread.groupBy("pair").agg(
        F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("ax"), F.regr_avgy(y, x).alias("ay"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
    )
    names = F.array(*(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y")) for a, b in pairs))
    # Pairs are listed even where there are no rows at all.
    listed = df.sparkSession.range(1).select(F.posexplode(names).alias("pair", "_v")).select("pair", "_v.x", "_v.y")
    return listed.join(F.broadcast(found), "pair", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


def pearson_pairs(df: DataFrame, columns: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Pearson's r and its two-sided p for every unordered pair ``a`` before ``b``.

    r = sxy / sqrt(sxx·syy) over pairwise-complete rows is null for a constant column
    instead of raising.
    """
    long = pair_sums(df, list(combinations(columns, 2))).select(
        F.concat("x", F.lit(" x "), "y").alias("correlation"), "n",
        F.try_divide("sxy", F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
    )
    r = F.col("r")
    r_ok = r.isNotNull() & ~F.isnan(r)
    p = F.when(r_ok, t_two_sided_p_from_r(r, F.col("n")))
    return long.select(
        "correlation",
        "n",
        F.when(r_ok, r).alias("r"),
        p.alias("p_value"),
        F.coalesce(p < F.lit(alpha), F.lit(False)).alias("reject_null"),
    )


def _level_stats(df: DataFrame, category: str, measures: Sequence[str]) -> DataFrame:
    """Per level and measure: n, mean, sample std and the complement mean.

    One ``rollup`` over the category gives every level and the grand total in a single
    shuffle; the complement (all other rows, null level included) is total minus level.
    The grouped result is small, so the total is spread with a window over it.
    """
    aggs = [F.grouping_id().alias("_gid")]
    for i, m in enumerate(measures):
        x = clean_float(df, m).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.sum(x).alias(f"s{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
        ]
    grouped = df.rollup(category).agg(*aggs)
    everything = Window.partitionBy(F.lit(0))
    totals = []
    for i, _ in enumerate(measures):
        totals += [
            F.max(F.when(F.col("_gid") == 1, F.col(f"n{i}"))).over(everything).alias(f"tn{i}"),
            F.max(F.when(F.col("_gid") == 1, F.col(f"s{i}"))).over(everything).alias(f"ts{i}"),
        ]
    with_totals = grouped.select("*", *totals).where(
        (F.col("_gid") == 0) & F.col(category).isNotNull()
    )
    structs = []
    for i, m in enumerate(measures):
        rest_n = F.col(f"tn{i}") - F.col(f"n{i}")
        structs.append(
            F.struct(
                F.lit(category).alias("category_column"),
                F.col(category).cast("string").alias("category_value"),
                F.lit(m).alias("measure"),
                F.col(f"n{i}").cast("long").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("sd"),
                F.try_divide(F.col(f"ts{i}") - F.col(f"s{i}"), rest_n.cast("double")).alias("mu0"),
            )
        )
    return with_totals.select(F.inline(F.array(*structs)))


def _t_stat(stats: DataFrame) -> Column:
    defined = (F.col("n") >= 2) & (F.col("sd") > 0) & F.col("mu0").isNotNull()
    return F.when(
        defined, (F.col("mean") - F.col("mu0")) / (F.col("sd") / F.sqrt(F.col("n").cast("double")))
    )


def ttest_by_category(
    df: DataFrame,
    categories: Sequence[str],
    measures: Sequence[str],
    alpha: float = 0.05,
    alternative: str = "two-sided",
) -> DataFrame:
    """One-sample t-test of each level's mean against the mean of all other rows.

    For every category column, non-null level and measure: t = (mean − mu0) / (s/√n) on
    n − 1 degrees of freedom, mu0 taken as fixed. ``p_value`` is always two-sided; with
    ``alternative="greater"`` the null is rejected when p/2 < alpha and t > 0.
    """
    frames = []
    for category in categories:
        stats = _level_stats(df, category, measures)
        t = _t_stat(stats)
        p = t_two_sided_p(t, F.col("n") - F.lit(1))
        if alternative == "greater":
            reject = (p / F.lit(2.0) < F.lit(alpha)) & (t > F.lit(0.0))
        elif alternative == "two-sided":
            reject = p < F.lit(alpha)
        else:
            raise ValueError("alternative must be 'two-sided' or 'greater'")
        frames.append(
            stats.select(
                "category_column",
                "category_value",
                "measure",
                "n",
                t.alias("t_stat"),
                p.alias("p_value"),
                F.coalesce(reject, F.lit(False)).alias("reject_null"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ttest_by_neighbourhood(df: DataFrame, x: str, y: str, measure: str) -> DataFrame:
    """One-sample t-test of the rows in and around each grid cell (whole numbers ``x``, ``y``)
    against the mean of all other rows.

    One row per cell that holds any: ``n``, and over the cell and its eight neighbours
    ``n_around``, ``mean_around``, ``t_stat`` and ``p_value`` (two-sided; null where undefined).
    Rows without a cell count among the others only; ``measure`` must not be missing. Rows
    are added up per cell first, so at most nine partial results meet in a neighbourhood.
    """
    value = F.col(measure).cast("double")
    total = df.agg(F.count(value).alias("n"), F.sum(value).alias("sum")).first()
    cells = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(x, y).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("var"),
        F.min(value).alias("low"), F.max(value).alias("high"),
    )
    step = F.explode(F.array(*(F.lit(d) for d in (-1, 0, 1))))
    spread = cells.withColumn("_dx", step).withColumn("_dy", step)
    own = F.when((F.col("_dx") == 0) & (F.col("_dy") == 0), F.col("n"))
    around = spread.groupBy((F.col(x) + F.col("_dx")).alias(x), (F.col(y) + F.col("_dy")).alias(y)).agg(
        F.max(own).alias("n"), F.sum("n").alias("n_around"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
        F.collect_list(F.struct("n", "mean", "var")).alias("_parts"),
        (F.min("low") < F.max("high")).alias("_varies"),
    ).where(F.col("n").isNotNull())
    squares = F.aggregate(
        "_parts", F.lit(0.0), lambda s, p: s + p["n"] * (p["var"] + (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean")))
    )
    rest = F.lit(total["n"]) - F.col("n_around")
    stats = around.select(
        x, y, F.col("n").alias("n_cell"), F.col("n_around").alias("n"), "mean",
        F.when(F.col("_varies"), F.sqrt(F.try_divide(squares, F.col("n_around") - 1))).alias("sd"),
        F.try_divide(F.lit(total["sum"]) - F.col("n_around") * F.col("mean"), rest).alias("mu0"),
    )
    t = _t_stat(stats)
    return stats.select(
        x, y, F.col("n_cell").alias("n"), F.col("n").alias("n_around"), F.col("mean").alias("mean_around"),
        t.alias("t_stat"), t_two_sided_p(t, F.col("n") - 1).alias("p_value"),
    )


def with_adjusted_p(tests: DataFrame, p: str, name: str) -> DataFrame:
    """Add ``name``: the p-values adjusted for the number of tests, so that of those below a
    level at most that share is expected to be false discoveries. Null where ``p`` is.

    The ranking window holds all tests, one row each, not the rows that they were made on.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col(p).asc_nulls_last())
    up_to = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = order.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    scaled = F.col(p) * F.count(p).over(Window.partitionBy(F.lit(0))) / F.count(p).over(up_to)
    ranked = tests.withColumn("_scaled", scaled)
    return ranked.withColumn(name, F.when(F.col(p).isNotNull(), F.min("_scaled").over(beyond))).drop("_scaled")


def ttest_level_greater(
    df: DataFrame, category: str, level, measure: str, alpha: float = 0.05
) -> DataFrame:
    """One-sided test that one level's mean exceeds the mean of all other rows.

    One aggregate with conditional sums gives the level's n, mean and deviation and the
    complement's mean (null category rows included in the complement).
    """
    x = clean_float(df, measure).cast("double")
    hit = F.col(category).eqNullSafe(F.lit(level))
    stats = df.agg(
        F.count(F.when(hit, x)).alias("n"),
        F.avg(F.when(hit, x)).alias("mean"),
        F.stddev_samp(F.when(hit, x)).alias("sd"),
        F.avg(F.when(~hit, x)).alias("mu0"),
    )
    t = _t_stat(stats)
    p = t_two_sided_p(t, F.col("n") - F.lit(1))
    reject = (p / F.lit(2.0) < F.lit(alpha)) & (t > F.lit(0.0))
    return stats.select(
        F.lit(category).alias("category_column"),
        F.lit(str(level)).alias("category_value"),
        F.lit(measure).alias("measure"),
        F.col("n").cast("long").alias("n"),
        t.alias("t_stat"),
        p.alias("p_value"),
        F.coalesce(reject, F.lit(False)).alias("reject_null"),
    )


def chi_square_2x2(
    crosstab: DataFrame, row: str, col: str, count: str = "n", alpha: float = 0.05, yates: bool = True
) -> DataFrame:
    """Independence test on a contingency table in long form ``(row, col, count)`` with
    every cell present (zeros included).

    Expected counts come from windows over the cells (the table is tiny); at one degree
    of freedom Yates' correction uses max(|O − E| − 0.5, 0). If an expected count is 0
    the statistic and p are null.
    """
    everything = Window.partitionBy(F.lit(0))
    cells = crosstab.select(
        F.col(count).cast("double").alias("o"),
        F.sum(count).over(Window.partitionBy(row)).cast("double").alias("rt"),
        F.sum(count).over(Window.partitionBy(col)).cast("double").alias("ct"),
        F.sum(count).over(everything).cast("double").alias("total"),
        F.size(F.collect_set(row).over(everything)).alias("nr"),
        F.size(F.collect_set(col).over(everything)).alias("nc"),
    ).withColumn("e", F.try_divide(F.col("rt") * F.col("ct"), F.col("total")))
    dof = (F.col("nr") - F.lit(1)) * (F.col("nc") - F.lit(1))
    diff = F.abs(F.col("o") - F.col("e"))
    corrected = F.when(dof == 1, F.greatest(diff - F.lit(0.5), F.lit(0.0))).otherwise(diff) if yates else diff
    term = F.try_divide(corrected * corrected, F.col("e"))
    summed = cells.agg(
        F.sum(F.col("o")).cast("long").alias("n"),
        F.sum(term).alias("_chi2"),
        F.min(F.col("e")).alias("_emin"),
        F.max(dof).cast("int").alias("dof"),
    )
    chi2 = F.when(F.col("_emin") > 0, F.col("_chi2"))
    p = chi2_upper_p(chi2, F.col("dof"))
    return summed.select(
        "n",
        chi2.alias("chi2"),
        "dof",
        p.alias("p_value"),
        F.coalesce(p < F.lit(alpha), F.lit(False)).alias("reject_null"),
    )


def stack_results(results: Mapping[str, DataFrame], name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of several results below each other, matched by column name; ``name`` holds
    the result that a row comes from, and a field that a result lacks is null.

    ``columns`` gives the order of the columns and may leave some out. No row is merged.
    """
    stacked = None
    for key, result in results.items():
        rows = result.select(F.lit(key).alias(name), *(c for c in result.columns if c != name))
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    return stacked.select(name, *columns) if columns else stacked
