"""Bucket listings: the latest listing and the monthly drops it holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube import schemas
from tripcube.functions.expressions import month_from_filename

DROP_SUFFIX = ".parquet"
LOOKUP_KEY = "taxi_zone_lookup.csv"


def distinct_listing(listings: DataFrame) -> DataFrame:
    """One row per (snapshot_id, object_key); repeated copies collapse."""
    return listings.dropDuplicates(["snapshot_id", "object_key"])


def latest_listing(listings: DataFrame) -> DataFrame:
    """Rows of the snapshot with the greatest snapshot_id."""
    newest = listings.agg(F.max("snapshot_id").alias("snapshot_id"))
    # One row by construction, so the broadcast is bounded.
    return distinct_listing(listings.join(F.broadcast(newest), "snapshot_id"))


def is_drop(key="object_key"):
    return F.col(key).endswith(DROP_SUFFIX)


def list_drops(listings: DataFrame) -> DataFrame:
    """filename, month, etag, size_bytes, last_modified of the latest
    listing's monthly drops (the lookup csv is not a drop)."""
    return latest_listing(listings).where(is_drop()).select(
        F.col("object_key").alias("filename"),
        month_from_filename("object_key").alias("month"),
        "etag",
        "size_bytes",
        "last_modified",
    )


def version_tag(size: Column, modified: Column) -> Column:
    """Opaque version tag of a file from its size and modification time,
    quoted like an object-store etag.  A rewrite that keeps both unchanged is
    not detected; object stores that expose real etags should list those."""
    micros = F.unix_micros(modified.cast("timestamp"))
    digest = F.sha2(F.concat_ws(":", size.cast("string"), micros.cast("string")), 256)
    return F.concat(F.lit('"'), F.substring(digest, 1, 32), F.lit('"'))


def listing_from_folder(spark: SparkSession, folder: str, snapshot_id: int) -> DataFrame:
    """One listing snapshot of the files under ``folder`` (any Hadoop URI),
    shaped like ``bucket_listings``.  Only file metadata is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(folder).select("path", "length", "modificationTime"))
    return files.select(
        F.lit(snapshot_id).cast("long").alias("snapshot_id"),
        F.localtimestamp().alias("listed_at"),
        F.element_at(F.split("path", "/"), -1).alias("object_key"),
        version_tag(F.col("length"), F.col("modificationTime")).alias("etag"),
        F.col("length").cast("long").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    ).select(*schemas.BUCKET_LISTINGS.fieldNames())
