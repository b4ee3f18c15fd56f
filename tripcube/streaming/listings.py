"""Listing streams: change events between consecutive listings, and the
refresh that keeps the warehouse current as listings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcube import schemas
from tripcube.operators.joins import ZoneRoles
from tripcube.plans.refresh import apply_pending, detect_changes
from tripcube.sources.listings import distinct_listing, is_drop
from tripcube.sources.warehouse import Warehouse
from tripcube.streaming.sources import run_to_end, start_every

SEEN = schemas.struct_of(*[(f.name, f.dataType) for f in schemas.BUCKET_LISTINGS], ("batch", schemas.L))
LISTED = schemas.struct_of(
    ("filename", schemas.S), ("etag", schemas.S), ("snapshot_id", schemas.L), ("batch", schemas.L))


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Keep ``rows`` as the state of one micro-batch; a replay replaces them."""
    (rows.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def change_events(rows: DataFrame) -> DataFrame:
    """Events between consecutive snapshots of ``rows``, the first of which
    follows an empty bucket.

    Each snapshot's rows are paired with the next snapshot's by key in one
    full outer join; the snapshot order itself is a small window over the
    snapshot ids (one row per listing)."""
    snaps = rows.select("snapshot_id", "listed_at").dropDuplicates(["snapshot_id"])
    following = snaps.select("snapshot_id", F.lead("snapshot_id").over(Window.orderBy("snapshot_id")).alias("_next"))
    now = rows.select("snapshot_id", "object_key", "etag")
    earlier = (now.join(following, "snapshot_id").where(F.col("_next").isNotNull())
               .select(F.col("_next").alias("snapshot_id"), "object_key", F.col("etag").alias("_before")))
    both = now.join(earlier, ["snapshot_id", "object_key"], "full")
    event = (F.when(F.col("_before").isNull(), F.lit("added"))
             .when(F.col("etag").isNull(), F.lit("removed"))
             .when(F.col("etag") != F.col("_before"), F.lit("changed")))
    return both.select("snapshot_id", "object_key",
                       F.coalesce("etag", "_before").alias("etag"),
                       event.alias("event")).where(F.col("event").isNotNull()).join(
        snaps, "snapshot_id").select("snapshot_id", "listed_at", "object_key", "etag", "event")


class ListingChangeEvents:
    """foreachBatch sink that keeps the listing rows seen so far.

    Events are derived from those rows when they are read, so a snapshot may
    be split over batches or arrive late: its events, and those of the
    snapshot after it, come out as if all rows had arrived together."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.seen_path = f"{out_dir}/seen"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, self.seen_path)

    def events(self) -> DataFrame:
        return change_events(distinct_listing(_read_or_empty(self.spark, self.seen_path, SEEN)))


def run_listing_change_events(listings: DataFrame, out_dir: str) -> DataFrame:
    """Run the change-event stream over everything available; return events."""
    sink = ListingChangeEvents(listings.sparkSession, out_dir)
    run_to_end(listings.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return sink.events()


class StreamingRefresh:
    """foreachBatch sink applying each micro-batch of listings to a warehouse.

    ``state_path`` keeps, for every drop, the version that its last listing
    (by snapshot id) showed, so rows of an older snapshot that arrive late
    never bring an old version back.  The ledger is written after the cubes
    in each batch, so a batch replayed after a crash finds either nothing
    pending (already recorded) or the same drops (rebuilt again,
    idempotently)."""

    def __init__(self, warehouse: Warehouse, records: DataFrame, roles: ZoneRoles, state_path: str):
        self.warehouse, self.records, self.roles = warehouse, records, roles
        self.state_path = state_path

    def _last_listed(self, before: int) -> DataFrame:
        """The state that the last micro-batch under ``before`` left."""
        kept = _read_or_empty(self.warehouse.spark, self.state_path, LISTED).where(F.col("batch") < before)
        return kept.where(F.col("batch") == kept.agg(F.max("batch")).scalar()).drop("batch")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        drops = batch.where(is_drop()).select(F.col("object_key").alias("filename"), "etag", "snapshot_id")
        last = self._last_listed(batch_id).unionByName(drops).groupBy("filename").agg(
            F.max_by("etag", "snapshot_id").alias("etag"), F.max("snapshot_id").alias("snapshot_id"))
        _write_batch(last, batch_id, self.state_path)
        pending = detect_changes(self._last_listed(batch_id + 1), self.warehouse.ledger())
        # An error keeps the batch uncommitted, so the next start retries it.
        apply_pending(self.warehouse, self.records, self.roles, pending, all_or_error=True)


def run_streaming_refresh(listings: DataFrame, warehouse: Warehouse, records: DataFrame,
                          roles: ZoneRoles, checkpoint: str) -> DataFrame:
    sink = StreamingRefresh(warehouse, records, roles, f"{checkpoint}/listed")
    run_to_end(listings.writeStream.foreachBatch(sink), checkpoint)
    return warehouse.ledger()


def start_streaming_refresh(listings: DataFrame, warehouse: Warehouse, records: DataFrame,
                            roles: ZoneRoles, checkpoint: str, every: str = "30 seconds"):
    """Keep the warehouse current for as long as the query runs, checking
    for new listing snapshots every ``every``."""
    return start_every(listings.writeStream.foreachBatch(
        StreamingRefresh(warehouse, records, roles, f"{checkpoint}/listed")), checkpoint, every)
