"""Filling missing values with the most frequent value of ever wider groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import missing


def _most_frequent(counts: DataFrame, columns: Sequence[str], group: Sequence[str]) -> DataFrame:
    """One row per ``group``: the most frequent value of each of ``columns``, the smallest in
    a tie, under the names ``_0``, ``_1``, …"""
    values = [f"_v{i}" for i in range(len(columns))]
    totals = counts.groupBy("_column", *group, *values).agg(F.sum("_n").alias("_n"))
    best = F.min_by(F.struct(*values), F.struct(-F.col("_n"), *values))
    chosen = totals.groupBy("_column", *group).agg(best.alias("_best"))
    return chosen.groupBy(*group).agg(
        *(F.max(F.when(F.col("_column") == i, F.col(f"_best.{v}"))).alias(f"_{i}") for i, v in enumerate(values))
    )


def fill_from_groups(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str], listed: str = "inferred"
) -> DataFrame:
    """Fill missing (null or NaN) values of ``columns`` with the most frequent present value
    among the rows with the same value in the first of ``groups``; where there is none, in
    the second, and so on; at last among all rows. Ties go to the smallest value, text by
    code point. ``listed`` names the columns filled in each row.

    Only given values are evidence, never filled ones. Rows whose group value is missing
    look to the next group. A column without any value stays null.

    Values are counted once, per combination of groups, before anything is shuffled; each
    group's choice is made from these counts, so a group that holds a large share of all
    rows costs as much as it has distinct values.
    """
    columns, groups = list(columns), list(groups)

    def given(c: str) -> Column:
        return F.when(~missing(df, c), F.col(c))

    def entry(own: int) -> Column:
        """One column's value in a field of its own type; the other fields are null."""
        values = [given(c) if i == own else F.lit(None).cast(df.schema[c].dataType) for i, c in enumerate(columns)]
        return F.struct(
            F.lit(own).alias("_column"), (~missing(df, columns[own])).alias("_given"),
            *(v.alias(f"_v{i}") for i, v in enumerate(values)),
        )

    entries = F.filter(F.array(*map(entry, range(len(columns)))), lambda e: e["_given"])
    counts = df.select(*(given(g).alias(g) for g in groups), F.inline(entries)).groupBy(
        "_column", *groups, *(f"_v{i}" for i in range(len(columns)))
    ).agg(F.count(F.lit(1)).alias("_n"))

    out, choices = df, [[given(c)] for c in columns]
    for level, group in enumerate(groups):
        best = _most_frequent(counts.where(F.col(group).isNotNull()), columns, [group]).select(
            F.col(group).alias(f"_g{level}"), *(F.col(f"_{i}").alias(f"_g{level}_{i}") for i in range(len(columns)))
        )
        out = out.join(best, out[group] == best[f"_g{level}"], "left")
        for i, options in enumerate(choices):
            options.append(F.col(f"_g{level}_{i}"))
    # One row: the most frequent values overall.
    overall = _most_frequent(counts, columns, []).first()
    for i, (c, options) in enumerate(zip(columns, choices)):
        options.append(F.lit(overall[f"_{i}"]).cast(df.schema[c].dataType))
    filled = [F.coalesce(*options) for options in choices]
    names = F.array_compact(F.array(*(
        F.when(missing(df, c) & value.isNotNull(), F.lit(c)) for c, value in zip(columns, filled)
    )))
    kept = [filled[columns.index(c)].alias(c) if c in columns else F.col(c) for c in df.columns if c != listed]
    return out.select(*kept, names.alias(listed))
