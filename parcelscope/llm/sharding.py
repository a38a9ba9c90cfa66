"""Shards cut along a Hilbert curve through several metadata columns.

Each column is quantised to a few bits, the Hilbert index of the resulting grid cell
orders the rows, and equal runs of that order are the shards. Neighbours on the curve are
neighbours in every column, so each shard covers a small box of the metadata space and
its files' minimum and maximum values let a reader skip most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from parcelscope.llm.ordering import with_positions


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (n × dimensions, each
    coordinate below 2^bits), by the transpose method: undo the curve's rotations from
    the top bit down, Gray-encode, interleave the bits."""
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            on = (x[i] >> b) & 1 == 1
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(on, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | (((axis ^ flip) >> b) & 1)
    return index


def quantised(df: DataFrame, column: str, bits: int, name: str) -> DataFrame:
    """Add ``name``: ``column`` as an order-preserving code below 2^bits, null as 0.

    Numbers are cut at approximate quantiles of all rows; other values are ranked among
    the distinct values, so a value held by very many rows is still one code.
    """
    cells = 1 << bits
    if isinstance(df.schema[column].dataType, NumericType):
        shares = [i / cells for i in range(1, cells)]
        cuts = df.agg(F.percentile_approx(column, shares, 10_000)).first()[0] or []
        below = [F.when(F.col(column) > F.lit(cut), 1).otherwise(0) for cut in sorted(set(cuts))]
        return df.withColumn(name, sum(below, F.lit(0)))
    values = df.select(F.col(column).alias("_value")).where("_value is not null").distinct()
    codes = with_positions(values, [F.col("_value")], "_rank", "_values").select(
        "_value", F.floor(F.col("_rank") * cells / F.col("_values")).cast("int").alias(name)
    )
    return (
        df.join(codes, F.col(column) == F.col("_value"), "left")
        .drop("_value")
        .withColumn(name, F.coalesce(name, F.lit(0)))
    )


def hilbert_shards(
    df: DataFrame, dimensions: Sequence[str], n_shards: int, tie_break: Sequence[Column], bits: int = 5
) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1), ``slot`` (0, 1, … within the shard, in curve
    order) and ``curve`` (the Hilbert index) to ``df``.

    Shard sizes differ by at most one row. Nulls take the lowest code of their column;
    rows alike in all dimensions follow ``tie_break``; repeated rows each get a slot; an
    empty frame gives an empty result. Columns of ``df`` named like the added ones are
    replaced, all others stay.
    """
    added, names = ("shard", "slot", "curve"), [f"dimension{i}" for i in range(len(dimensions))]
    ties = [f"tie{i}" for i in range(len(tie_break))]
    df = df.select(
        F.struct(*(c for c in df.columns if c not in added)).alias("row"),
        *(F.col(c).alias(n) for c, n in zip(dimensions, names)), *(c.alias(n) for c, n in zip(tie_break, ties)),
    )
    codes = [f"code{i}" for i in range(len(dimensions))]
    for column, code in zip(names, codes):
        df = quantised(df, column, bits, code)

    @F.pandas_udf("long")
    def on_curve(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([c.to_numpy() for c in columns], axis=1), bits))

    df = df.withColumn("curve", on_curve(*codes)).drop(*codes)
    placed = with_positions(df, [F.col("curve"), *map(F.col, ties)], "_at", "_rows")
    shard = F.expr(f"_at * {n_shards} div _rows")
    first = F.expr(f"(_shard * _rows + {n_shards - 1}) div {n_shards}")
    return (
        placed.withColumn("_shard", shard)
        .withColumn("slot", F.col("_at") - first)
        .withColumn("shard", F.col("_shard").cast("int"))
        .select("row.*", *added)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in curve order, for pruned reads."""
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
