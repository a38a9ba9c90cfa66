"""Running record count and mean logerror per county and sale month over a stream.

Sale records are read as a stream, re-deliveries are dropped by id (streaming state), and
each record is joined to the static property table for its county. The running
aggregate keeps count and sum per (county, month); it is checkpointed, so a restart
resumes without counting a record twice. Late records count in their own sale month.

The sink writes each batch's complete result, whose size is bounded by the number of
counties times months, as a new version under its batch id; readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.plans.study import fips_to_county
from parcelscope.session import join_path, run_dir
from parcelscope.sources import tables as T


def monthly_error_stream(spark: SparkSession, source_dir: str, properties: DataFrame, glob: str = "*.parquet"):
    stream = spark.readStream.schema(T.PREDICTIONS_SCHEMA).option("pathGlobFilter", glob).parquet(source_dir)
    records = stream.where(F.col("transactiondate").isNotNull() & F.col("parcelid").isNotNull()).dropDuplicates(["id"])
    counties = properties.select("parcelid", fips_to_county(F.col("fips")).alias("county")).where(
        F.col("county").isNotNull()
    )
    joined = records.join(counties, on="parcelid", how="inner")
    return joined.groupBy("county", F.trunc("transactiondate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("logerror").alias("sum_logerror")
    )


def _write_version(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    batch.write.mode("overwrite").parquet(join_path(table_dir, "versions", f"batch_id={batch_id}"))


def read_monthly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    versions = spark.read.parquet(join_path(table_dir, "versions"))
    newest = versions.agg(F.max("batch_id")).scalar()
    return versions.where(F.col("batch_id") == newest).select(
        "county",
        "month",
        F.col("n").cast("long").alias("n"),
        (F.col("sum_logerror") / F.col("n")).alias("mean_logerror"),
    )


def run_monthly_stream(
    spark: SparkSession, source_dir: str, properties: DataFrame, table_dir: str,
    checkpoint_dir: str | None = None, glob: str = "*.parquet",
) -> DataFrame:
    checkpoint_dir = checkpoint_dir or join_path(table_dir, "_checkpoint")
    agg = monthly_error_stream(spark, source_dir, properties, glob)
    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: _write_version(df, bid, table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_monthly_table(spark, table_dir)


def stream_monthly_error_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale records of ``data_dir`` joined to its property table; restart once
    from the checkpoint; return count and mean logerror per county and month."""
    table_dir = run_dir(spark, "stream_monthly_error_by_county")
    props = T.read_properties(spark, data_dir)
    checkpoint = join_path(table_dir, "_checkpoint")
    # A pattern: a stream accepts a table that is a single file only by pattern.
    source = join_path(data_dir, "predictions_2017.parque[t]")
    run_monthly_stream(spark, source, props, table_dir, checkpoint)
    return run_monthly_stream(spark, source, props, table_dir, checkpoint)
