"""Global positions in a sort order without bringing the rows together in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.storage import written

# monotonically_increasing_id() holds the partition above this many bits of row number.
ROW_BITS = 33


def with_positions(df: DataFrame, order: Sequence[Column], position: str, total: str) -> DataFrame:
    """Add ``position`` (0, 1, 2, … in ``order``) and ``total`` (the number of rows).

    Rows are range-partitioned and sorted by ``order`` and written once; the sizes of the
    written partitions, one row each, give every partition's first position. Rows that tie
    in ``order`` get neighbouring positions in any sequence. An empty frame stays empty.
    """
    laid_out = df.repartitionByRange(*order).sortWithinPartitions(*order)
    laid_out = written(laid_out.withColumn(position, F.monotonically_increasing_id()), "positions")
    part = F.shiftright(F.col(position), ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = laid_out.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    parts = parts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias(total),
    )
    # One row per partition of the layout: small at any size.
    row = F.col(position).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (
        laid_out.withColumn("_part", part)
        .join(F.broadcast(parts), "_part")
        .withColumn(position, row + F.col("_first"))
        .drop("_part", "_first")
    )
