"""Feature engineering with separate fit and transform steps.

Fitting is one aggregate whose small result (levels, or an offset and a scale per
column) is brought to the driver; transforming is column arithmetic with those numbers
as literals, so it adds no join and no shuffle to the plan it is applied to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import clean_float, indicator, right_closed_bins


@dataclass(frozen=True)
class OneHot:
    """Levels per encoded column; the first level of each is the omitted reference."""

    levels: dict[str, list]

    def feature_names(self) -> list[str]:
        return [f"{c}_{lvl}" for c, lvls in self.levels.items() for lvl in lvls[1:]]

    def indicators(self) -> list[Column]:
        return [
            indicator(F.col(c), lvl).alias(f"{c}_{lvl}")
            for c, lvls in self.levels.items()
            for lvl in lvls[1:]
        ]

    def transform(self, df: DataFrame, keep_source: bool = True) -> DataFrame:
        out = df.select("*", *self.indicators())
        return out if keep_source else out.drop(*self.levels.keys())


def fit_one_hot(
    df: DataFrame,
    columns: Sequence[str],
    declared: dict[str, Sequence] | None = None,
    max_levels: int = 1000,
) -> OneHot:
    """Learn the levels of each column: a declared order where given, else the distinct
    non-null values sorted ascending. At most ``max_levels`` levels are collected per
    column; a column with more is rejected rather than truncated."""
    declared = dict(declared or {})
    levels: dict[str, list] = {}
    learn = [c for c in columns if c not in declared]
    if learn:
        # A bounded-memory distinct estimate first, so a column with millions of values
        # is rejected before any set of its values is built.
        approx = df.agg(*[F.approx_count_distinct(F.col(c), 0.01).alias(c) for c in learn]).first()
        for c in learn:
            if approx[c] > 2 * max_levels:
                raise ValueError(f"{c} has more than {max_levels} levels")
        row = df.agg(
            *[
                F.slice(F.array_sort(F.collect_set(F.col(c))), 1, max_levels + 1).alias(c)
                for c in learn
            ]
        ).first()
        for c in learn:
            values = list(row[c] or [])
            if len(values) > max_levels:
                raise ValueError(f"{c} has more than {max_levels} levels")
            levels[c] = values
    for c in columns:
        if c in declared:
            levels[c] = list(declared[c])
    return OneHot({c: levels[c] for c in columns})


@dataclass(frozen=True)
class Scaler:
    """Per column ``(offset, scale)``; transform gives ``(x - offset) / scale``."""

    params: dict[str, tuple[float | None, float | None]]
    suffix: str = "_scaled"
    extra: dict[str, dict[str, float | None]] | None = None

    def columns(self) -> list[Column]:
        out = []
        for c, (offset, scale) in self.params.items():
            expr = (F.col(c).cast("double") - F.lit(offset).cast("double")) / F.lit(scale).cast("double")
            out.append(expr.alias(f"{c}{self.suffix}"))
        return out

    def transform(self, df: DataFrame, keep_source: bool = True) -> DataFrame:
        out = df.select("*", *self.columns())
        return out if keep_source else out.drop(*self.params.keys())

    def to_frame(self, spark) -> DataFrame:
        """One row per column: ``column_name``, the fitted statistics and ``scale``."""
        rows = []
        for c, (offset, scale) in self.params.items():
            stats = (self.extra or {}).get(c, {})
            rows.append((c, stats.get("min_value"), stats.get("max_value"), offset, scale))
        return spark.createDataFrame(
            rows, "column_name string, min_value double, max_value double, offset double, scale double"
        )


def _nonzero(v: float | None) -> float | None:
    if v is None:
        return None
    return 1.0 if v == 0 else float(v)


def fit_minmax(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled") -> Scaler:
    """Min and max of every column in one aggregate; a zero range scales by 1, so a
    constant column maps to 0. New data is not clipped."""
    aggs = []
    for i, c in enumerate(columns):
        x = clean_float(df, c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    params, extra = {}, {}
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        scale = None if lo is None else _nonzero(hi - lo)
        params[c] = (lo, scale)
        extra[c] = {"min_value": lo, "max_value": hi}
    return Scaler(params, suffix, extra)


def fit_standard(df: DataFrame, columns: Sequence[str], suffix: str = "_std") -> Scaler:
    """Mean and population standard deviation per column; a zero deviation scales by 1."""
    aggs = []
    for i, c in enumerate(columns):
        x = clean_float(df, c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    params = {c: (row[f"m{i}"], _nonzero(row[f"s{i}"])) for i, c in enumerate(columns)}
    return Scaler(params, suffix)


def fit_custom(
    df: DataFrame,
    columns: Sequence[str],
    offset: Callable[[Column], Column],
    scale: Callable[[Column], Column],
    suffix: str = "_scaled",
) -> Scaler:
    """A caller-chosen scaler: ``offset`` and ``scale`` are aggregate builders, such as
    ``F.avg`` and ``F.stddev_pop`` or ``F.min`` and a range."""
    aggs = []
    for i, c in enumerate(columns):
        x = clean_float(df, c).cast("double")
        aggs += [offset(x).alias(f"o{i}"), scale(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return Scaler({c: (row[f"o{i}"], _nonzero(row[f"s{i}"])) for i, c in enumerate(columns)}, suffix)


def bin_column(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the right-closed bin label of ``column``, null outside the bins."""
    return df.withColumn(name, right_closed_bins(F.col(column), edges, labels))


@dataclass(frozen=True)
class ScaleAndEncode:
    """One-hot encoding followed by scaling, both fitted on the same frame."""

    encoder: OneHot | None
    scaler: Scaler | None

    def feature_names(self) -> list[str]:
        names = self.encoder.feature_names() if self.encoder else []
        if self.scaler:
            names += [f"{c}{self.scaler.suffix}" for c in self.scaler.params]
        return names

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        if self.encoder:
            out = self.encoder.transform(out)
        if self.scaler:
            out = self.scaler.transform(out)
        return out


def fit_scale_and_encode(
    df: DataFrame,
    columns_to_encode: Sequence[str] | None = None,
    columns_to_scale: Sequence[str] | None = None,
    declared_levels: dict[str, Sequence] | None = None,
) -> ScaleAndEncode:
    """Fit the encoder and the min-max scaler; either is skipped when its list is None."""
    encoder = fit_one_hot(df, columns_to_encode, declared_levels) if columns_to_encode else None
    scaler = fit_minmax(df, columns_to_scale) if columns_to_scale else None
    return ScaleAndEncode(encoder, scaler)
