"""Streaming readers of Parquet files that land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcube import schemas

# What a micro-batch of trips takes if no number of files is given: enough to
# keep a cluster busy, whatever the size of the files.
BATCH_BYTES = 1 << 30


def parquet_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                   files_per_batch: int | None = 1) -> DataFrame:
    """New Parquet files anywhere under ``folder`` (optionally matching
    ``glob``), read with a declared schema, a few files per micro-batch or, for
    None, as many as make up ``BATCH_BYTES``."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def listing_stream(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    return parquet_stream(spark, folder, schemas.BUCKET_LISTINGS, glob)


def trip_stream(spark: SparkSession, folder: str, glob: str | None = None,
                files_per_batch: int | None = 1) -> DataFrame:
    return parquet_stream(spark, folder, schemas.TRIP_RECORDS, glob, files_per_batch)


def run_to_end(writer, checkpoint: str):
    """Start a query that processes everything available, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_every(writer, checkpoint: str, every: str = "30 seconds"):
    """Start a long-running query that checks for new files on a fixed
    interval; returns the running StreamingQuery."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
