"""A table of each parcel's latest sale records, kept current batch by batch.

Parcels are spread over hash buckets. A batch reads and rewrites only the buckets that its
parcels fall in; all other files stay as they are. Nothing is changed in place: a batch
writes new bucket folders and then a small list of the folders that are current, and counts
from the moment that list is complete. A batch that failed half-way so leaves the table as
it was, and a batch that arrives again is recognised by its number and skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.joins import latest_per_key
from parcelscope.session import complete_tables, join_path
from parcelscope.sources import tables as T

RECORD_COLUMNS = ["id", "parcelid", "transactiondate", "logerror"]
BUCKETS = 64


def _latest(records: DataFrame) -> DataFrame:
    return latest_per_key(records.select(*RECORD_COLUMNS), "parcelid", "transactiondate", record_id="id")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("parcelid"), F.lit(buckets)).cast("int")


def _versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The path of the folder list of every complete batch, by batch number."""
    return {int(path.rsplit("/", 1)[1].split("-")[0]): path for path in complete_tables(spark, join_path(table_dir, "versions"))}


def _folders(spark: SparkSession, path: str) -> dict[int, str]:
    """One row per bucket: where its current rows are."""
    return {r["bucket"]: r["folder"] for r in spark.read.schema("bucket int, folder string").json(path).collect()}


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table after the last complete batch; empty before the first."""
    versions = _versions(spark, table_dir)
    folders = list(_folders(spark, versions[max(versions)]).values()) if versions else []
    return _read(spark, folders)


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], T.PREDICTIONS_SCHEMA).select(*RECORD_COLUMNS)
    return spark.read.schema(T.PREDICTIONS_SCHEMA).parquet(*folders).select(*RECORD_COLUMNS)


def merge_batch(batch: DataFrame, table_dir: str, number: int | None = None, buckets: int = BUCKETS) -> None:
    """Merge a batch of sale records into the table at ``table_dir``, which the first batch
    creates.

    Per parcel, a newer date replaces its records, records of the same date are added, older
    ones and repeated ids change nothing; records without parcel or date are ignored.
    ``number`` orders the batches and tells a repeated one apart; by default it is the next.
    ``buckets`` must stay the same for a table.
    """
    spark = batch.sparkSession
    versions = _versions(spark, table_dir)
    number = max(versions, default=-1) + 1 if number is None else number
    if number in versions:
        return
    earlier = [n for n in versions if n < number]
    current = _folders(spark, versions[max(earlier)]) if earlier else {}
    incoming = _latest(batch).withColumn("bucket", _bucket(buckets))
    touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
    if touched:
        stored = _read(spark, [current[b] for b in touched if b in current])
        merged = _latest(stored.unionByName(incoming.drop("bucket"))).withColumn("bucket", _bucket(buckets))
        data = join_path(table_dir, "data", f"{number}-{uuid.uuid4().hex}")
        # Small buckets share a task, a bucket with very many records is split over several.
        merged.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(data)
        current |= {b: join_path(data, f"bucket={b}") for b in touched}
    rows = spark.createDataFrame(list(current.items()), "bucket int, folder string")
    rows.coalesce(1).write.json(join_path(table_dir, "versions", f"{number}-{uuid.uuid4().hex}"))
