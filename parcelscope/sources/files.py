"""File and database sources and sinks: CSV, JDBC and a read-through cache.

A cached acquire always reads back what it wrote, with the schema stored beside it, so a
cache hit and a miss return the same types.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.session import join_path, path_exists

# Options shared by the CSV writer and reader so that a round trip is exact: quotes are
# escaped by doubling, leading and trailing spaces are kept, and dates use ISO format.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": "",
}


def csv_sink(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with headered CSV part files, one per partition, no row index."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    drop_index: bool = True,
) -> DataFrame:
    """Read headered CSV. With no schema the types are inferred and a leading unnamed
    index column (``_c0``), as written by tools that save a row index, is dropped."""
    # multiLine keeps quoted values with line breaks whole; files stay splittable by
    # being many parts, one per written partition.
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").option("multiLine", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    if drop_index and df.columns and df.columns[0] in ("_c0", ""):
        df = df.drop(df.columns[0])
    return df


def sql_source(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Load a table or an ad-hoc query result from a relational database over JDBC.

    For big tables give ``partition_column`` with bounds and ``num_partitions`` so the
    read is split into parallel range queries; joins are then done in Spark.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        return reader.option("query", query).load()
    if table is None:
        raise ValueError("give a table or a query")
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def cached_acquire(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    path: str,
    refresh: bool = False,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read-through cache: use the CSV folder at ``path`` if it is complete and no
    refresh is forced; otherwise build the frame, save it there and read it back.

    The frame's schema is kept in ``<path>.schema``. Only a CSV folder that was put there by
    other means has none; its types are inferred unless ``schema`` is given."""
    schema_path = path.rstrip("/") + ".schema"
    complete = path_exists(spark, join_path(path, "_SUCCESS"))
    if refresh or not complete:
        built = build()
        schema = schema or built.schema
        # Stored before the data, so complete data always has its schema.
        stored = spark.range(1).select(F.lit(schema.json()).alias("value"))
        stored.write.mode("overwrite").text(schema_path)
        csv_sink(built, path)
    elif schema is None and path_exists(spark, join_path(schema_path, "_SUCCESS")):
        schema = T.StructType.fromJson(json.loads(spark.read.text(schema_path, wholetext=True).first()[0]))
    return csv_scan(spark, path, schema=schema)
