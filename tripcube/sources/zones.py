"""The zone lookup and the pickup / drop-off roles the cubes join on.

Names are kept exactly as published: no trimming or case folding, so ids
that share a name merge in every answer, and 'N/A' / 'Unknown' stay strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube import schemas

# Fields of the published file may stand in double quotes, where a doubled
# quote means one quote.  An empty field is NULL.
CSV_FORMAT = {"quote": '"', "escape": '"', "nullValue": ""}


def scan_zones(lookup: DataFrame) -> DataFrame:
    """location_id, borough, zone, service_zone; one row per lookup row."""
    return lookup.select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup read from its published comma-separated file."""
    return scan_zones(spark.read.schema(schemas.ZONE_LOOKUP).csv(path, header=True, **CSV_FORMAT))


def current_lookup_lines(lines: DataFrame) -> DataFrame:
    """The lines of the version published last."""
    return lines.where(F.col("etag") == lines.agg(F.max_by("etag", "published_at")).scalar())


def zones_from_lines(lines: DataFrame) -> DataFrame:
    """The zone lookup from the text lines (line_no, line) of one version of
    its file; line 1 is the header, and a repeated line number counts once."""
    row = F.from_csv("line", schemas.ZONE_LOOKUP.simpleString()[len("struct<"):-1].replace(":", " "), CSV_FORMAT)
    body = lines.where(F.col("line_no") > 1).dropDuplicates(["line_no"])
    return scan_zones(body.select(row.alias("row")).select("row.*"))


def pickup_role(zones: DataFrame) -> DataFrame:
    return zones.select(
        F.col("location_id").alias("PULocationID"),
        F.col("zone").alias("pickup_zone"),
        F.col("borough").alias("pickup_borough"),
    )


def dropoff_role(zones: DataFrame) -> DataFrame:
    return zones.select(
        F.col("location_id").alias("DOLocationID"),
        F.col("zone").alias("dropoff_zone"),
        F.col("borough").alias("dropoff_borough"),
    )
