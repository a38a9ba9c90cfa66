"""Counting rows that resemble a given one, without comparing them pair by pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.operators.clean import missing_in_row


def count_resembling(
    rows: DataFrame, sought: DataFrame, same: Sequence[str], near: str, most_apart: float, scaled: str, one_in: int
) -> DataFrame:
    """The distinct ``sought`` values (columns ``same``, ``near``, ``scaled``) with
    ``n_resembling``: how many ``rows`` are equal in ``same``, at most ``most_apart`` away in
    ``near`` and at most one ``one_in``-th of the sought value away in ``scaled``.

    A row with the sought values counts too. Null and NaN resemble nothing.

    Rows are first reduced to distinct values with a count. Within each cell of equal
    ``same`` and ``near``, one sort by ``scaled`` gives running counts, and a sought value
    reads them at the two ends of its range. So a cell costs as much as it has distinct
    values, however many rows share them, and no pairs are formed.
    """
    columns = [*same, near, scaled]
    counts = rows.where(missing_in_row(rows, columns) == 0).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    sought = sought.where(missing_in_row(sought, columns) == 0).select(*columns).distinct()
    # The values of `near` that occur beside each combination of `same`: a short list.
    lists = counts.groupBy(*same).agg(F.collect_set(near).alias("_steps"))
    reach = F.filter("_steps", lambda v: F.abs(v - F.col(near)) <= most_apart)
    ends = sought.join(lists, list(same)).select(*columns, F.explode(reach).alias("_cell"))
    # Positions are scaled by `one_in`, which keeps comparisons of whole numbers exact. At
    # equal positions the lower end comes before the rows and the upper end after them.
    x = F.col(scaled).cast("double")
    low = F.struct((x * (one_in - 1)).alias("at"), F.lit(0).alias("turn"), F.lit(-1).alias("sign"))
    high = F.struct((x * (one_in + 1)).alias("at"), F.lit(2).alias("turn"), F.lit(1).alias("sign"))
    ends = ends.where(x >= 0).select(*columns, "_cell", F.inline(F.array(low, high)), F.lit(0).cast("long").alias("n"))
    values = counts.select(
        *columns, F.col(near).alias("_cell"), (x * one_in).alias("at"), F.lit(1).alias("turn"), F.lit(0).alias("sign"), "n"
    )
    running = Window.partitionBy(*same, "_cell").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    found = ends.unionByName(values).withColumn("n", F.sum("n").over(running)).where("sign != 0")
    return found.groupBy(*columns).agg(F.sum(F.col("n") * F.col("sign")).alias("n_resembling"))
