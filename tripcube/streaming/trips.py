"""Trip-row streams: cubes maintained while rows of drop versions arrive in
any order and split across files.

Every micro-batch adds a small table of partial counts and leaves all earlier
ones alone; they are summed when the cube is read.  Counts are kept per drop
*version* (source_file, source_etag, published_at), so rows of a superseded
version that arrive late never mix with the current one.  Now and then the
tables so far are summed into one, without the versions that no cube needs any
more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripcube import schemas
from tripcube.functions.expressions import (
    flag_is,
    gross_fare,
    hour_of_day,
    month_from_filename,
    wait_seconds,
)
from tripcube.functions.sums import money_parts, money_total
from tripcube.operators.filters import shared_requests, valid_waits
from tripcube.operators.joins import ZoneRoles, with_both_zones, with_pickup_zone
from tripcube.sources.trips import current_versions
from tripcube.streaming.sources import run_to_end

VERSION = ["source_file", "source_etag", "published_at"]
COMPACT_EVERY = 20


class PartialCounts:
    """Tables of counts under ``path``: one per micro-batch in ``batches``, and
    in ``totals`` the sums up to some batch.

    A replayed batch replaces its own table only.  Totals always go to a new
    folder, so a crash while they are written loses nothing: readers take the
    newest totals and the batches after them."""

    def __init__(self, path: str, schema: StructType, counts: list[str], compact_every: int = COMPACT_EVERY):
        self.path, self.schema, self.counts, self.compact_every = path, schema, counts, compact_every

    def add(self, partial: DataFrame, batch_id: int) -> None:
        self._write(partial, "batches", batch_id)
        if batch_id % self.compact_every == self.compact_every - 1:
            self._write(current_versions(self.read(partial.sparkSession, batch_id)), "totals", batch_id)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The sums of all batches, or of those up to ``upto``."""
        totals, batches = self._table(spark, "totals"), self._table(spark, "batches")
        if upto is not None:  # a replayed batch must not read what came of it before
            totals, batches = totals.where(F.col("batch") < upto), batches.where(F.col("batch") <= upto)
        newest = totals.agg(F.max("batch")).first()[0]
        if newest is not None:
            batches = totals.where(F.col("batch") == newest).union(batches.where(F.col("batch") > newest))
        keys = [name for name in self.schema.names if name not in self.counts]
        return batches.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in self.counts])

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        (rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{self.path}/{table}"))

    def _table(self, spark: SparkSession, table: str) -> DataFrame:
        schema = StructType(self.schema.fields + schemas.struct_of(("batch", schemas.L)).fields)
        try:
            return spark.read.schema(schema).parquet(f"{self.path}/{table}")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return spark.createDataFrame([], schema)
            raise


def _maintained(stream: DataFrame, count: Callable[[DataFrame], DataFrame], counts: list[str],
                out_dir: str, compact_every: int) -> DataFrame:
    """Run ``count`` over every micro-batch and return the sums of its
    columns ``counts`` for each file's current version."""
    kept = PartialCounts(f"{out_dir}/counts", count(stream).schema, counts, compact_every)
    run_to_end(stream.writeStream.foreachBatch(lambda batch, batch_id: kept.add(count(batch), batch_id)),
               f"{out_dir}/checkpoint")
    return (current_versions(kept.read(stream.sparkSession))
            .withColumn("filename", F.col("source_file")).withColumn("month", month_from_filename("source_file")))


def _with_seen_versions(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """``rows`` and, for every version in the batch, one that counts nothing:
    a correction of which no row is counted still replaces the version before."""
    seen = batch.select(*VERSION).distinct().withColumn("n", F.lit(0))
    return rows.withColumn("n", F.lit(1)).unionByName(seen, allowMissingColumns=True)


def run_streaming_pay_cube(stream: DataFrame, out_dir: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Gross fare and driver pay per drop and licensee, maintained as rows
    stream in."""
    amounts = {"total_gross_fare": gross_fare(), "total_driver_pay": F.col("driver_pay")}
    parts = {f"{name}_{i}": part for name, amount in amounts.items() for i, part in enumerate(money_parts(amount))}

    def count(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*VERSION, "hvfhs_license_num").agg(*[F.sum(part).alias(name) for name, part in parts.items()])

    cube = _maintained(stream, count, list(parts), out_dir, compact_every)
    totals = {name: money_total([F.col(f"{name}_{i}") for i in range(3)]) for name in amounts}
    return cube.withColumns(totals).select(*schemas.PAY_CUBE.fieldNames())


def run_streaming_shared_cube(stream: DataFrame, roles: ZoneRoles, out_dir: str,
                              compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Shared requests and matches per drop and zone-name pair, maintained
    as rows stream in (each batch is joined with the broadcast lookup)."""

    def count(rows: DataFrame) -> DataFrame:
        kept = with_both_zones(shared_requests(rows), roles).select(
            *VERSION, "pickup_zone", "dropoff_zone", "shared_match_flag")
        return _with_seen_versions(kept, rows).groupBy(*VERSION, "pickup_zone", "dropoff_zone").agg(
            F.sum("n").alias("shared_requests"), F.count_if(flag_is("shared_match_flag")).alias("shared_matches"))

    cube = _maintained(stream, count, ["shared_requests", "shared_matches"], out_dir, compact_every)
    return cube.where("shared_requests > 0").select(*schemas.SHARED_CUBE.fieldNames())


def run_streaming_daily_wait_histogram(stream: DataFrame, roles: ZoneRoles, out_dir: str,
                                       compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Exact daily wait histogram maintained as rows stream in; no row is
    dropped for arriving late."""

    def count(rows: DataFrame) -> DataFrame:
        kept = with_pickup_zone(valid_waits(rows), roles).select(
            *VERSION, F.to_date("pickup_datetime").alias("pickup_date"), "pickup_zone",
            hour_of_day("pickup_datetime").alias("hour_of_day"),
            wait_seconds("request_datetime", "pickup_datetime").alias("wait_seconds"))
        return _with_seen_versions(kept, rows).groupBy(
            *VERSION, "pickup_date", "pickup_zone", "hour_of_day", "wait_seconds").agg(F.sum("n").alias("n"))

    cube = _maintained(stream, count, ["n"], out_dir, compact_every)
    return cube.where("n > 0").select(*schemas.DAILY_WAIT_HISTOGRAM.fieldNames())
