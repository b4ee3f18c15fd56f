"""Trip drops: pick drop versions and tag rows with their file and month.

``trip_records`` holds every version ever published of every monthly drop,
keyed by ``(source_file, source_etag)``.  Questions read each file's current
version (greatest ``published_at``); refreshes read exactly the versions a
listing names.  The set of versions is metadata (one row per published file
version), so it is resolved first and turned into a filter that Parquet can
push into the scan.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripcube import schemas
from tripcube.functions.expressions import month_from_filename
from tripcube.sources.listings import version_tag


def latest_versions(trips: DataFrame) -> DataFrame:
    """The current version of each file: its greatest published_at."""
    return trips.groupBy("source_file").agg(F.max("published_at").alias("published_at"))


def restrict_to_versions(trips: DataFrame, versions: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``trips`` whose ``cols`` equal a row of ``versions``, which is
    small metadata and is fetched once."""
    return rows_of_versions(trips, versions.select(*cols).distinct().collect(), cols)


def rows_of_versions(trips: DataFrame, rows: list[Row], cols: list[str]) -> DataFrame:
    """Rows of ``trips`` whose ``cols`` equal one of ``rows``.

    The values of each column go into the scan, which skips the row groups (or
    folders) of other files and versions; what is left is looked up among the
    wanted pairs.
    """
    if not rows:
        return trips.where(F.lit(False))
    for name in cols:
        values = {row[name] for row in rows}
        known = f"{name} IN ({', '.join(sorted(_literal(v) for v in values - {None})) or 'NULL'})"
        trips = trips.where(f"{known} OR {name} IS NULL" if None in values else known)
    if len(rows) == 1:
        return trips
    kinds = dict(trips.select(*cols).dtypes)
    pairs = ", ".join(f"struct({', '.join(_literal(row[name], kinds[name]) for name in cols)})" for row in rows)
    return trips.where(f"struct({', '.join(cols)}) IN ({pairs})")


def _literal(value: str | datetime.datetime | None, kind: str = "string") -> str:
    """A fetched value in SQL.  Timestamps here are zone-less, so their
    wall-clock text stands for them whatever the session's time zone."""
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    return f"CAST(NULL AS {kind})" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def current_versions(trips: DataFrame) -> DataFrame:
    """Rows of each file's current version, repeated rows kept."""
    return restrict_to_versions(trips, latest_versions(trips), ["source_file", "published_at"])


def listed_versions(trips: DataFrame, drops: DataFrame) -> DataFrame:
    """Rows of the versions named by ``drops`` (filename, etag)."""
    named = drops.select(
        F.col("filename").alias("source_file"), F.col("etag").alias("source_etag")
    )
    return restrict_to_versions(trips, named, ["source_file", "source_etag"])


def tag_source(trips: DataFrame, keep_version: bool = False) -> DataFrame:
    """Trip columns plus ``filename`` and ``month`` (YYYY-MM in the name).

    A row belongs to its file's month whatever its timestamps say."""
    extra = ["source_etag", "published_at"] if keep_version else []
    return trips.select(
        F.col("source_file").alias("filename"),
        month_from_filename("source_file").alias("month"),
        *extra,
        *schemas.TRIP_COLUMN_NAMES,
    )


def scan_trips(trips: DataFrame) -> DataFrame:
    """Every row of every file's current version, tagged; nothing filtered."""
    return tag_source(current_versions(trips))


def read_drop_files(spark: SparkSession, paths) -> DataFrame:
    """Monthly drop files read in one pass with the declared drop schema and
    shaped like ``trip_records``: each row carries its file name, the file's
    version tag (as a folder listing computes it) and modification time."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    drops = spark.read.schema(schemas.TRIP_DROP).parquet(*paths)
    meta = F.col("_metadata")
    return drops.select(
        meta["file_name"].alias("source_file"),
        version_tag(meta["file_size"], meta["file_modification_time"]).alias("source_etag"),
        meta["file_modification_time"].cast("timestamp_ntz").alias("published_at"),
        *schemas.TRIP_COLUMN_NAMES,
    )
