"""Read the input tables with declared schemas (no inference).

A data folder holds ``trip_records``, ``zone_lookup``, ``bucket_listings``
and ``file_ledger`` as Parquet, each named ``<table>.parquet``.  Jobs that
track the zone lookup's version also read ``tracked_ledger`` (a ledger that
records it) and ``lookup_lines`` (the text of its published versions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcube import schemas

TABLE_SCHEMAS = {
    "trip_records": schemas.TRIP_RECORDS,
    "zone_lookup": schemas.ZONE_LOOKUP,
    "bucket_listings": schemas.BUCKET_LISTINGS,
    "file_ledger": schemas.LEDGER,
    "tracked_ledger": schemas.LEDGER,
    "lookup_lines": schemas.LOOKUP_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_records")


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_lookup")


def bucket_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_listings")


def file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_ledger")


def tracked_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_ledger")


def lookup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_lines")
