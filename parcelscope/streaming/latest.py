"""Keep each parcel's latest sale records current as record files arrive.

The source folder is read with Structured Streaming and a declared schema. Every
micro-batch is merged into a latest-records table under its batch number. The checkpoint
keeps the files read so far, and the table skips a number it has already merged, so stops,
failures and restarts neither lose nor repeat a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelscope.session import join_path, run_dir
from parcelscope.sources import tables as T
from parcelscope.streaming.latest_table import merge_batch, read_latest


def start_latest_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, glob: str = "*.parquet",
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream from ``source_dir`` into the table at ``table_dir``.

    By default it processes what has arrived and stops; with ``processing_time``, such as
    ``"1 minute"``, it goes on looking for new files.
    """
    reader = spark.readStream.schema(T.PREDICTIONS_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, number: merge_batch(batch, table_dir, number)
    )
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def run_latest_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str | None = None, glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process everything that has arrived, wait for it, and return the table."""
    checkpoint_dir = checkpoint_dir or join_path(table_dir, "_checkpoint")
    start_latest_stream(spark, source_dir, table_dir, checkpoint_dir, glob, max_files_per_trigger).awaitTermination()
    return read_latest(spark, table_dir)


def stream_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale-record files of ``data_dir`` into a latest-records table, stop,
    restart from the checkpoint (nothing is processed twice), and return the table."""
    table_dir = run_dir(spark, "stream_latest_transactions")
    # A pattern: a stream accepts a table that is a single file only by pattern.
    source = join_path(data_dir, "predictions_2017.parque[t]")
    run_latest_stream(spark, source, table_dir)
    return run_latest_stream(spark, source, table_dir)
