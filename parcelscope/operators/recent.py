"""What happened in a row's group during the days before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_recent_mean(df: DataFrame, group: str, day: str, value: str, days: int, n: str, mean: str) -> DataFrame:
    """Add ``n`` and ``mean``: how many other rows of the same ``group`` are dated 1 to ``days``
    days earlier, and their mean ``value`` (null when there are none).

    Rows of the same day never count, and a null group or day matches nothing. Rows are
    first added up per group and day, so the window moves over a group's days, however many
    rows a day has, and the join back is keyed by both.
    """
    x = F.col(value).cast("double")
    daily = df.where(F.col(group).isNotNull() & F.col(day).isNotNull()).groupBy(group, day).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(x).alias("_values"), F.sum(x).alias("_sum")
    )
    before = Window.partitionBy(group).orderBy(F.unix_date(day)).rangeBetween(-days, -1)
    recent = daily.select(
        group, day, F.sum("_rows").over(before).alias(n),
        F.try_divide(F.sum("_sum").over(before), F.sum("_values").over(before)).alias(mean),
    )
    return df.join(recent, [group, day], "left").withColumn(n, F.coalesce(n, F.lit(0)).cast("long"))
