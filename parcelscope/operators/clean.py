"""Row and column cleaning: category filters, missing-value pruning, flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import missing, round_half_even


def select_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the named columns; names that are absent are ignored."""
    return df.drop(*columns)


def filter_categories(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly; nulls are dropped.

    A plain ``IN`` predicate, so it is pushed towards the scan and through joins.
    """
    return df.where(F.col(column).isin(list(values)))


def segment_and_complement(df: DataFrame, column: str, values: Sequence) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` is one of ``values``, and every other row including those with a
    null category. Without values the segment is empty."""
    hit = F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return df.where(hit), df.where(~hit)


def flag_category(df: DataFrame, column: str, value, name: str) -> DataFrame:
    """Add boolean ``name``: ``column`` equals ``value``; null counts as false."""
    return df.withColumn(name, F.col(column).eqNullSafe(F.lit(value)))


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``rows`` plus, per column, the count of null-or-NaN values.

    A single aggregate over all columns (one scan, partial counts per partition);
    the result is wide but has exactly one row.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(missing(df, c)).alias(f"m{i}") for i, c in enumerate(columns)]
    return df.agg(*aggs)


def null_profile(df: DataFrame, max_null: float = 1.0, digits: int = 4) -> DataFrame:
    """Per column: ``column_name``, ``position`` (1-based), ``count_null`` and
    ``percent_null``, a 0-1 fraction rounded half to even; keeps fractions ``<= max_null``.

    The counts come from one aggregate; the unpivot to one row per column runs on that
    single row.
    """
    columns = df.columns
    counts = missing_counts(df, columns)
    stack = ", ".join(f"'{c}', {i + 1}, m{i}" for i, c in enumerate(columns))
    long = counts.selectExpr(
        "rows", f"stack({len(columns)}, {stack}) as (column_name, position, count_null)"
    )
    share = F.try_divide(F.col("count_null").cast("double"), F.col("rows").cast("double"))
    return (
        long.select(
            "column_name",
            F.col("position").cast("int").alias("position"),
            F.col("count_null").cast("long").alias("count_null"),
            round_half_even(share, digits).alias("percent_null"),
        )
        .where(F.col("percent_null") <= F.lit(max_null))
    )


def sparse_column_decisions(
    df: DataFrame, max_null_fraction: float = 0.01, digits: int = 4
) -> DataFrame:
    """Per column: ``column_name``, ``position``, ``missing_share`` (rounded half to even)
    and ``kept`` = share strictly below ``max_null_fraction``. With no rows the share is
    null and nothing is kept."""
    columns = df.columns
    counts = missing_counts(df, columns)
    stack = ", ".join(f"'{c}', {i + 1}, m{i}" for i, c in enumerate(columns))
    long = counts.selectExpr(
        "rows", f"stack({len(columns)}, {stack}) as (column_name, position, n_missing)"
    )
    share = round_half_even(
        F.try_divide(F.col("n_missing").cast("double"), F.col("rows").cast("double")), digits
    )
    return long.select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        share.alias("missing_share"),
        F.coalesce(share < F.lit(max_null_fraction), F.lit(False)).alias("kept"),
    )


def drop_sparse_columns(
    df: DataFrame, max_null_fraction: float = 0.01, digits: int = 4
) -> tuple[DataFrame, list[str]]:
    """Keep columns whose rounded missing share is strictly below the threshold.

    The decision needs one small action: the per-column shares (one row per column)
    reach the driver, and the projection is then planned on the surviving names in
    their original order. Returns the pruned frame and the kept names.
    """
    decisions = sparse_column_decisions(df, max_null_fraction, digits).collect()
    kept = {r["column_name"] for r in decisions if r["kept"]}
    names = [c for c in df.columns if c in kept]
    return df.select(*names), names


def missing_in_row(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Number of the given columns that are null or NaN in each row."""
    columns = list(columns or df.columns)
    if not columns:
        return F.lit(0)
    terms = [missing(df, c).cast("int") for c in columns]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def row_missing_keep(df: DataFrame, columns: Sequence[str], max_null_fraction: float) -> Column:
    """True where the row's missing share over ``columns`` is strictly below the threshold."""
    n = len(columns)
    if n == 0:
        return F.lit(True)
    return (missing_in_row(df, columns).cast("double") / F.lit(float(n))) < F.lit(max_null_fraction)


def drop_sparse_rows(df: DataFrame, max_null_fraction: float = 0.01) -> DataFrame:
    """Keep rows whose unrounded missing share over all columns is below the threshold."""
    return df.where(row_missing_keep(df, df.columns, max_null_fraction))


def flag_outliers(
    df: DataFrame, column: str, lower: float, upper: float, name: str = "is_outlier"
) -> DataFrame:
    """Add ``name``: ``column`` lies strictly outside ``[lower, upper]``; rows are kept.

    A value on a fence is not an outlier; a missing value is not one either.
    """
    x = F.col(column)
    flag = (x < F.lit(float(lower))) | (x > F.lit(float(upper)))
    return df.withColumn(name, F.coalesce(flag, F.lit(False)))


def feature_target_split(df: DataFrame, target: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Features (everything but target) and ``(key, target)``; the key is never a feature
    in the models, which take explicit feature lists."""
    return df.drop(target), df.select(key, target)
