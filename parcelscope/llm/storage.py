"""Intermediate tables written once to the shared folder and read back.

A written table cuts the lineage: a lost executor re-reads files that every machine can
see, and a table used several times is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from parcelscope.session import run_dir

# Paths of the tables written inside the innermost block of temporary tables.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


def written(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """``df`` stored as Parquet below ``spark.checkpoint.dir``, read with its own schema.

    A ``lasting`` table outlives the block of :func:`temporary_tables` that it is written in.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    if not lasting and (paths := _temporary.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that were written inside the block when it ends, also on an error.

    Whatever is computed from them must be written as a lasting table, or elsewhere, before.
    Without such a block, tables stay for as long as results may still be read from them.
    """
    paths: list[str] = []
    token = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
