"""Column expressions used across the operators; all stay inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.DoubleType, T.FloatType)
NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType)


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def column_type(df: DataFrame, name: str) -> T.DataType:
    """The type of column ``name``; a clear error naming the column when it is absent
    (for example pruned by the missing-value rule upstream)."""
    if name not in df.columns:
        raise ValueError(f"column {name!r} is not in the input; it has {df.columns}")
    return df.schema[name].dataType


def missing(df: DataFrame, name: str) -> Column:
    """True where column ``name`` is missing: null, or NaN for floating columns."""
    c = F.col(name)
    if is_float(column_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column) -> Column:
    """Turn NaN into null so that it does not poison averages or sort above numbers."""
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_float(df: DataFrame, name: str) -> Column:
    """Column ``name`` with NaN read as null when it is a floating column."""
    if is_float(column_type(df, name)):
        return nan_to_null(F.col(name))
    return F.col(name)


def round_half_even(c: Column, digits: int) -> Column:
    """Round ``c`` to ``digits`` decimals, half to even on the scaled value.

    Scaling first and rounding to an integer with ``rint`` matches the usual array-library
    behaviour bit for bit; ``bround`` rounds the decimal expansion instead and differs on
    values such as 199/20000.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def map_codes(c: Column, mapping: dict, default: str | None = None) -> Column:
    """Map codes to labels with a ``when`` chain; unknown and null codes give ``default``."""
    expr = None
    for code, label in mapping.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def right_closed_bins(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``c`` by the bin ``(edges[i], edges[i+1]]`` it falls in, else null.

    Bins include their upper edge and exclude the lower one, so the first edge itself and
    values above the last edge are unlabelled.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(float(lo))) & (c <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rescale(c: Column, factor: float) -> Column:
    """Multiply by a constant factor (such as 1e-6 for micro-degrees to degrees).

    Multiplying by the factor and dividing by its inverse can give different doubles;
    this multiplies, as the unit conversion is defined.
    """
    return c * F.lit(factor)


def indicator(c: Column, level) -> Column:
    """1 where ``c`` equals ``level`` (null-safe), else 0."""
    return c.eqNullSafe(F.lit(level)).cast("int")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, null when the divisor is zero or null (no error under ANSI mode)."""
    return F.try_divide(num, den)
