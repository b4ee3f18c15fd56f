"""Change detection, the ledger and incremental refresh of the warehouse.

A drop is identified by (filename, etag).  A refresh cycle compares the
latest bucket listing with the ledger, rebuilds every cube for the months of
new or republished drops, rebuilds the wait hotspot cache, and writes the
ledger last.  Cubes are keyed by month, so a correction replaces that
month's whole contribution however old it is, and rebuilding from scratch or
refreshing in any arrival order gives the same cubes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcube.functions.expressions import gross_fare, month_from_filename, pay_share_pct
from tripcube.functions.sums import exact_sum
from tripcube.operators import cubes, measures
from tripcube.operators.joins import ZoneRoles
from tripcube.sources.listings import LOOKUP_KEY, distinct_listing, is_drop, latest_listing, list_drops
from tripcube.sources.trips import listed_versions, tag_source
from tripcube.sources.warehouse import Warehouse, in_hour_order

# Cube name -> which measures of trips it is built from, and how.  The raw-value
# arrays (cubes.fare_distribution) are an export, not a refresh cube: one array
# holds a whole cell, which a hot cell cannot afford.  daily_fare_histogram
# holds the same values with their counts instead.
#
# These cubes have cells of a pickup zone and hour.  Their rows are dealt out once for all.
PICKUP_CUBES: dict[str, tuple[Callable, Callable]] = {
    "surge_cube": (measures.fare_rows, cubes.surge_medians_in_place),
    "surge_sketch": (measures.fare_rows, cubes.fare_summaries),
    "daily_fare_histogram": (measures.fare_rows, cubes.fares_by_day),
    "wait_distribution": (measures.wait_rows, cubes.waits_by_drop),
    "daily_wait_histogram": (measures.wait_rows, cubes.waits_by_day),
    "daily_wait_sketch": (measures.wait_rows, cubes.wait_summaries),
}
CUBE_BUILDERS: dict[str, tuple[Callable, Callable]] = PICKUP_CUBES | {
    "shared_cube": (measures.sharing_rows, cubes.sharing_by_drop),
    "daily_shared_cube": (measures.sharing_rows, cubes.sharing_by_day),
    "pay_cube": (measures.pay_rows, cubes.pay_by_drop),
    "rush_cube": (measures.rush_rows, cubes.rush_medians),
    "daily_duration_histogram": (measures.rush_rows, cubes.durations_by_day),
    "rush_sketch": (measures.rush_rows, cubes.duration_summaries),
}


log = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """Drops could not be rebuilt and are still pending."""


# ------------------------------------------------------------ detection
def detect_changes(drops: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed drops that need work: 'new' when the ledger lacks the name,
    'updated' when its etag differs.  Names and etags compare exactly."""
    led = ledger.select("filename", F.col("etag").alias("_ledger_etag"))
    joined = drops.select("filename", "etag").join(led, "filename", "left")
    reason = (F.when(F.col("_ledger_etag").isNull(), F.lit("new"))
              .when(F.col("_ledger_etag") != F.col("etag"), F.lit("updated")))
    return joined.select("filename", "etag", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def detect_changes_with_lookup(listings: DataFrame, ledger: DataFrame,
                               lookup_key: str = LOOKUP_KEY) -> DataFrame:
    """As :func:`detect_changes`, and when the lookup's listed etag differs
    from the ledger's (or the ledger has none) every other listed drop is
    marked 'lookup' so it is rebuilt against the new names."""
    latest = latest_listing(listings)
    listed = latest.where(F.col("object_key") == lookup_key).agg(F.max("etag")).scalar()
    seen = ledger.where(F.col("filename") == lookup_key).agg(F.max("etag")).scalar()
    lookup_changed = listed.isNotNull() & (seen.isNull() | (seen != listed))
    drops = latest.where(is_drop()).select(F.col("object_key").alias("filename"), "etag")
    led = ledger.select("filename", F.col("etag").alias("_ledger_etag"))
    joined = drops.join(led, "filename", "left").withColumn("_lookup_changed", lookup_changed)
    reason = (F.when(F.col("_ledger_etag").isNull(), F.lit("new"))
              .when(F.col("_ledger_etag") != F.col("etag"), F.lit("updated"))
              .when(F.coalesce(F.col("_lookup_changed"), F.lit(False)), F.lit("lookup")))
    return joined.select("filename", "etag", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def upsert_ledger(ledger: DataFrame, batch: DataFrame, processed_at=None) -> DataFrame:
    """Ledger after recording ``batch`` (filename, etag): batch names take
    the batch etag and a new processed_at; other names keep their row."""
    ts = processed_at if processed_at is not None else F.localtimestamp()
    new = batch.select("filename", F.col("etag").alias("_new_etag")).dropDuplicates(["filename"])
    both = ledger.join(new, "filename", "full")
    hit = F.col("_new_etag").isNotNull()
    return both.select(
        "filename",
        F.when(hit, F.col("_new_etag")).otherwise(F.col("etag")).alias("etag"),
        F.when(hit, ts.cast("timestamp_ntz")).otherwise(F.col("processed_at")).alias("processed_at"),
    )


def replay_refresh_cycles(listings: DataFrame) -> DataFrame:
    """Every listing cycle replayed from an empty ledger: which drops each
    processed and why.  The ledger before a cycle holds, per name, the etag
    of the last earlier listing that showed it, so the replay is one window
    over each key's own listings (bounded by the number of listings)."""
    drops = distinct_listing(listings).where(is_drop())
    by_key = Window.partitionBy("object_key").orderBy("snapshot_id")
    prev = F.lag("etag").over(by_key)
    cycles = drops.select("snapshot_id", "listed_at", F.col("object_key").alias("filename"),
                          "etag", prev.alias("_prev"))
    reason = (F.when(F.col("_prev").isNull(), F.lit("new"))
              .when(F.col("_prev") != F.col("etag"), F.lit("updated")))
    return cycles.select("snapshot_id", "listed_at", "filename", "etag",
                         reason.alias("reason")).where(F.col("reason").isNotNull())


def file_version_history(listings: DataFrame) -> DataFrame:
    """Every (object_key, etag) ever listed: first and last listing, how many
    listings, whether it is in the latest one and whether a later listing
    shows the key with another etag."""
    rows = distinct_listing(listings)
    newest = rows.agg(F.max("snapshot_id")).scalar()
    versions = rows.groupBy("object_key", "etag").agg(
        F.min("snapshot_id").alias("first_snapshot_id"),
        F.max("snapshot_id").alias("last_snapshot_id"),
        F.min_by("listed_at", "snapshot_id").alias("first_listed_at"),
        F.max_by("listed_at", "snapshot_id").alias("last_listed_at"),
        F.count_distinct("snapshot_id").alias("listings"),
        F.max_by("size_bytes", "snapshot_id").alias("size_bytes"),
        F.max_by("last_modified", "snapshot_id").alias("last_modified"),
    )
    # Versions are metadata (one row per object version): the window per key
    # is bounded by the versions of that key.
    later_other = Window.partitionBy("object_key")
    with_last = versions.withColumn(
        "_key_versions", F.collect_list(F.struct("etag", "last_snapshot_id")).over(later_other))
    superseded = F.exists(
        "_key_versions",
        lambda v: (v["etag"] != F.col("etag")) & (v["last_snapshot_id"] > F.col("last_snapshot_id")),
    )
    return with_last.select(
        "object_key", "etag", "first_snapshot_id", "last_snapshot_id", "first_listed_at",
        "last_listed_at", F.col("listings").cast("long").alias("listings"), "size_bytes",
        "last_modified", (F.col("last_snapshot_id") == newest).alias("in_latest"),
        superseded.alias("superseded"))


def pay_share_over_replay(listings: DataFrame, records: DataFrame) -> DataFrame:
    """The pay-share answer as it stood after each listing.  Versions are
    summed once, then each listing adds up the versions it shows, so no trip
    row is repeated per listing."""
    per_version = records.groupBy(
        F.col("source_file").alias("object_key"), F.col("source_etag").alias("etag"),
        month_from_filename("source_file").alias("month"), "hvfhs_license_num",
    ).agg(exact_sum(gross_fare()).alias("_gross"), exact_sum("driver_pay").alias("_pay"))
    shown = distinct_listing(listings).select("snapshot_id", "object_key", "etag")
    per = shown.join(per_version, ["object_key", "etag"]).groupBy(
        "snapshot_id", "month", "hvfhs_license_num").agg(
        exact_sum("_gross").alias("gross_fare"), exact_sum("_pay").alias("driver_pay"))
    return per.select("snapshot_id", "month", "hvfhs_license_num", "gross_fare", "driver_pay",
                      pay_share_pct("driver_pay", "gross_fare").alias("driver_pay_pct"))


# -------------------------------------------------------------- refresh
def month_versions(ledger: DataFrame, pending: DataFrame) -> DataFrame:
    """The versions that make up each month being rebuilt: pending drops at
    their new etag plus any other recorded drop of the same months."""
    new = pending.select("filename", "etag")
    kept = ledger.join(new.select("filename"), "filename", "left_anti").select("filename", "etag")
    months = new.select(month_from_filename("filename").alias("_month")).distinct()
    # A row a month.  Files without one in their names belong together, too.
    others = kept.join(F.broadcast(months), month_from_filename("filename").eqNullSafe(F.col("_month")), "left_semi")
    return new.unionByName(others)


def months_of(drops: DataFrame) -> list[str | None]:
    """The file months of ``drops`` (one row a file); None for files whose
    names have no month."""
    months = {r[0] for r in drops.select(month_from_filename("filename")).collect()}
    return sorted(months, key=lambda month: month or "")


# Cubes are independent, so several are built as concurrent Spark jobs.
PARALLEL_CUBES = 4


def rebuild_months(warehouse: Warehouse, records: DataFrame, roles: ZoneRoles,
                   versions: DataFrame, months: list[str | None]) -> None:
    """Build every cube for ``months`` from the trip rows of ``versions``.

    Trips are read once, into the stored measures from which all cubes follow.
    New cubes lie beside the old ones until the next ledger names them; if any
    fails, it never will."""
    trips = tag_source(listed_versions(records, versions))
    write = warehouse.write_cube("trip_measures", measures.trip_measures(trips))
    measured = warehouse.written_cube("trip_measures", write)
    pickups = in_hour_order(measures.pickups(measured, roles), measured.count(), "day_of_week", "dpm")

    def store(name: str) -> None:
        rows, build = CUBE_BUILDERS[name]
        if name in PICKUP_CUBES:
            warehouse.write_cube(name, build(rows(pickups)), write, True)
        else:
            warehouse.write_cube(name, build(rows(measured, roles)), write)

    try:
        with ThreadPoolExecutor(max_workers=PARALLEL_CUBES) as pool:
            for _ in pool.map(store, CUBE_BUILDERS):
                pass  # raises what a cube raised
    finally:
        pickups.unpersist()
    warehouse.hold(months, write)


def rebuild_wait_cache(warehouse: Warehouse, lookback_days: int = 30, hour: int = 8,
                       k: int = 25) -> None:
    hist = warehouse.next_cube("wait_distribution")
    warehouse.hold_tables(warehouse.write_table("wait_hotspots", cubes.wait_hotspots(
        hist, lookback_days=lookback_days, hour=hour, k=k)))


def apply_pending(warehouse: Warehouse, records: DataFrame, roles: ZoneRoles,
                  pending: DataFrame, extra_ledger_rows: DataFrame | None = None,
                  all_or_error: bool = False) -> list:
    """Process pending drops (filename, etag): rebuild their months in every
    cube, rebuild the wait cache, then record them in the ledger.

    Returns the drops recorded.  Nothing pending writes nothing.  If the
    batch fails, each drop is retried alone so one bad drop does not hold
    back the others; a drop that still fails is logged and stays pending.
    Raises RefreshError if no drop succeeds, or, with ``all_or_error``, if
    any fails; what succeeded is recorded first.  ``extra_ledger_rows`` (the
    zone lookup's version) are recorded only once every drop is rebuilt."""
    wanted = [(r.filename, r.etag) for r in pending.select("filename", "etag").collect()]
    if not wanted:
        return []
    spark = warehouse.spark
    ledger = warehouse.ledger()

    def frame(drops):
        return spark.createDataFrame(drops, "filename string, etag string")

    def run(drops, before):
        # Months hold the drops rebuilt so far, too.
        known = upsert_ledger(ledger, frame(before)) if before else ledger
        rebuild_months(warehouse, records, roles, month_versions(known, frame(drops)), months_of(frame(drops)))

    failed = {}
    try:
        run(wanted, [])
        done = wanted
    except Exception as batch_error:
        log.warning("refresh of %d drops failed, retrying one by one: %s", len(wanted), batch_error)
        done = []
        for drop in wanted:
            try:
                run([drop], done)
                done.append(drop)
            except Exception as error:
                log.error("drop %s (%s) failed and stays pending: %s", *drop, error)
                failed[drop] = error
    if done:
        rebuild_wait_cache(warehouse)
        batch = frame(done)
        if extra_ledger_rows is not None and not failed:
            batch = batch.unionByName(extra_ledger_rows.select("filename", "etag"))
        warehouse.append_ledger(upsert_ledger(ledger, batch))
    if failed and (all_or_error or not done):
        names = ", ".join(name for name, _ in failed)
        raise RefreshError(f"drops not refreshed: {names}") from next(iter(failed.values()))
    return done


def refresh_cycle(warehouse: Warehouse, listings: DataFrame, records: DataFrame,
                  roles: ZoneRoles) -> list:
    """One cycle: detect changes against the latest listing and apply them."""
    pending = detect_changes(list_drops(listings), warehouse.ledger())
    return apply_pending(warehouse, records, roles, pending)


def refresh_cycle_with_lookup(warehouse: Warehouse, listings: DataFrame, records: DataFrame,
                              roles: ZoneRoles, lookup_key: str = LOOKUP_KEY) -> list:
    """A cycle that also tracks the zone lookup: a republished lookup
    rebuilds every listed drop, and the lookup's etag is recorded in the
    ledger after the rebuild (so the next cycle sees it unchanged)."""
    ledger = warehouse.ledger()
    pending = detect_changes_with_lookup(listings, ledger)
    lookup = latest_listing(listings).where(F.col("object_key") == lookup_key).select(
        F.col("object_key").alias("filename"), "etag")
    seen = ledger.where(F.col("filename") == lookup_key).select("filename", "etag")
    lookup_changed = lookup.join(seen, ["filename", "etag"], "left_anti")
    if not pending.take(1):
        if lookup_changed.take(1):
            warehouse.append_ledger(upsert_ledger(ledger, lookup_changed))
        return []
    return apply_pending(warehouse, records, roles, pending, extra_ledger_rows=lookup_changed)


def apply_lookup(warehouse: Warehouse, records: DataFrame, roles: ZoneRoles,
                 version: DataFrame) -> list:
    """Rebuild every month with the zone names of ``roles`` and then record
    ``version`` (filename, etag), the lookup file that they come from.  A
    version already recorded changes nothing.  Returns the drops rebuilt."""
    if version.join(warehouse.ledger(), ["filename", "etag"], "left_anti").isEmpty():
        return []
    current = records.groupBy(F.col("source_file").alias("filename")).agg(
        F.max_by("source_etag", "published_at").alias("etag"))
    return apply_pending(warehouse, records, roles, current, extra_ledger_rows=version, all_or_error=True)


def warehouse_summary(warehouse: Warehouse, rebuilt: list[str]) -> DataFrame:
    """What a warehouse holds per month: its trips, how many of them stand
    behind each cube, and whether the month is one of ``rebuilt``."""
    held = warehouse.held()[0]
    months = (warehouse.cube_months("trip_measures", held).where("month IS NOT NULL")
              .groupBy("month").agg(F.count(F.lit(1)).alias("trips")))
    sizes = {"surge_trips": ("surge_cube", "trip_count"), "wait_trips": ("wait_distribution", "n"),
             "shared_requests": ("shared_cube", "shared_requests"), "rush_trips": ("rush_cube", "sample_size")}
    for name, (cube, column) in sizes.items():
        months = months.join(warehouse.cube_months(cube, held).groupBy("month").agg(F.sum(column).alias(name)), "month", "left")
    pay = warehouse.cube_months("pay_cube", held).groupBy("month").agg(
        exact_sum("total_gross_fare").alias("gross_fare"), exact_sum("total_driver_pay").alias("driver_pay"))
    return months.join(pay, "month", "left").select(
        "month", F.col("month").isin(*rebuilt).alias("rebuilt"), "trips",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in sizes], "gross_fare", "driver_pay")


def restore_from_ledger(warehouse: Warehouse, ledger: DataFrame, records: DataFrame,
                        roles: ZoneRoles) -> None:
    """Bring an empty warehouse to the state a ledger describes: the cubes
    hold exactly the recorded versions, and the ledger is stored as given."""
    recorded = ledger.select("filename", "etag")
    months = months_of(recorded)
    if months:
        rebuild_months(warehouse, records, roles, recorded, months)
        rebuild_wait_cache(warehouse)
    warehouse.append_ledger(ledger)


def rebuild_all(warehouse: Warehouse, listings: DataFrame, records: DataFrame,
                roles: ZoneRoles) -> None:
    """Build every cube from scratch from the latest listing's drops and write
    a fresh ledger (one row per listed drop, with or without trips)."""
    drops = list_drops(listings).select("filename", "etag")
    months = months_of(drops)
    if months:
        rebuild_months(warehouse, records, roles, drops, months)
    rebuild_wait_cache(warehouse)
    empty = warehouse.spark.createDataFrame([], "filename string, etag string, processed_at timestamp_ntz")
    warehouse.append_ledger(upsert_ledger(empty, drops))
