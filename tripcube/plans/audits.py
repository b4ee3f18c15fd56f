"""Audits of the drops and the lookup: dirty-row profiles, unknown ids,
zone-name collisions, stray pickups and the effect of corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcube import schemas
from tripcube.functions.expressions import month_from_filename, month_start, year_month
from tripcube.operators import cubes
from tripcube.operators.joins import ZoneRoles, bounded_broadcast
from tripcube.sources.listings import distinct_listing, is_drop
from tripcube.sources.trips import restrict_to_versions, tag_source

VERSION = ["source_file", "source_etag"]


def profile_drop_quality(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Row count and counts of each kind of dirty row per published version."""
    ids = bounded_broadcast(zones.select(F.col("location_id").alias("_id")).distinct())
    pu = ids.select(F.col("_id").alias("_pu"), F.lit(True).alias("_pu_known"))
    do = ids.select(F.col("_id").alias("_do"), F.lit(True).alias("_do_known"))
    t = (records.join(pu, records.PULocationID == pu._pu, "left")
         .join(do, records.DOLocationID == do._do, "left"))
    file_month = month_from_filename("source_file")
    pickup_month = year_month("pickup_datetime")
    counts = t.groupBy(*VERSION).agg(
        F.max("published_at").alias("published_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("base_passenger_fare").isNull()).alias("null_fare"),
        F.count_if(F.col("base_passenger_fare") < 0).alias("negative_fare"),
        F.count_if(F.col("trip_miles") == 0).alias("zero_miles"),
        F.count_if(F.col("request_datetime").isNull()).alias("null_request"),
        F.count_if(F.col("request_datetime") > F.col("pickup_datetime")).alias("request_after_pickup"),
        F.count_if(F.col("trip_time").isNull()).alias("null_trip_time"),
        F.count_if(F.col("airport_fee").isNull()).alias("null_airport_fee"),
        F.count_if(F.col("_pu_known").isNull()).alias("unknown_pickup"),
        F.count_if(F.col("_do_known").isNull()).alias("unknown_dropoff"),
        F.count_if(F.col("pickup_datetime").isNull()
                   | ~F.coalesce(pickup_month == file_month, F.lit(False))).alias("stray_pickup"),
    )
    # Exact copies: rows minus distinct rows.  Rows are dealt out by all their
    # values, so no version lands in one task, and only then counted: hardly two
    # are alike, and counts kept before that would fill memory.
    all_cols = ["source_file", "source_etag", "published_at", *schemas.TRIP_COLUMN_NAMES]
    repeats = records.repartition(*all_cols).groupBy(*all_cols).count().groupBy(*VERSION).agg(
        F.sum(F.col("count") - 1).alias("repeated_rows")
    )
    return counts.join(repeats, VERSION).select(
        "source_file", "source_etag", "published_at", "rows",
        F.col("repeated_rows").cast("long").alias("repeated_rows"),
        "null_fare", "negative_fare", "zero_miles", "null_request", "request_after_pickup",
        "null_trip_time", "null_airport_fee", "unknown_pickup", "unknown_dropoff", "stray_pickup",
    )


def unknown_location_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Ids used by current trips but absent from the lookup, per drop and
    role, with the trips each loses (a NULL id is its own row)."""
    ids = bounded_broadcast(zones.select(F.col("location_id")).distinct())
    parts = []
    for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        t = trips.select("filename", F.col(column).alias("location_id"))
        missing = t.join(ids, "location_id", "left_anti")
        parts.append(missing.groupBy("filename", "location_id").agg(
            F.count(F.lit(1)).alias("trips")).select(
            "filename", F.lit(role).alias("role"), "location_id", "trips"))
    return parts[0].unionByName(parts[1])


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Names shared by several ids once surrounding white space and case are
    ignored; exact_merge marks byte-identical names the answers merge."""
    named = zones.where(F.col("zone").isNotNull()).withColumn(
        "normalized_name",
        F.lower(F.regexp_replace("zone", r"(?U)^\s+|\s+$", "")),
    )
    same_raw = named.groupBy("normalized_name", "zone").agg(F.count(F.lit(1)).alias("_ids"))
    exact = same_raw.groupBy("normalized_name").agg(
        (F.max("_ids") >= 2).alias("exact_merge"))
    grouped = named.groupBy("normalized_name").agg(
        F.array_sort(F.collect_set("location_id")).alias("location_ids"),
        F.array_sort(F.collect_set("zone")).alias("raw_names"),
        F.array_sort(F.collect_set("borough")).alias("boroughs"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") >= 2)
    return grouped.join(exact, "normalized_name").select(
        "normalized_name", "location_ids", "raw_names", "boroughs", "exact_merge")


def stray_pickup_months(trips: DataFrame) -> DataFrame:
    """Per current drop, trips whose pickup month differs from the file's
    month (or is unknown), by the month they happened in."""
    totals = trips.groupBy("filename").agg(F.count(F.lit(1)).alias("_all"))
    pm = year_month("pickup_datetime")
    stray = trips.where(F.col("pickup_datetime").isNull()
                        | ~F.coalesce(pm == F.col("month"), F.lit(False)))
    counted = stray.groupBy("filename", F.col("month").alias("file_month"),
                            pm.alias("pickup_month")).agg(F.count(F.lit(1)).alias("trips"))
    return counted.join(totals, "filename").select(
        "filename", "file_month", "pickup_month", "trips",
        (F.col("trips") / F.col("_all")).cast("double").alias("share"))


def correction_impact(records: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Surge cells whose median or count differs between the previous and
    the current version of each republished drop."""
    versions = records.select(*VERSION, "published_at").distinct()
    newest_first = Window.partitionBy("source_file").orderBy(F.col("published_at").desc())
    ranked = versions.withColumn("_rank", F.row_number().over(newest_first)).withColumn(
        "_versions", F.count(F.lit(1)).over(Window.partitionBy("source_file")))
    pair = ranked.where((F.col("_versions") >= 2) & (F.col("_rank") <= 2))
    # Two rows per republished file: metadata, not data.
    pair_b = bounded_broadcast(pair.select(F.col("source_file").alias("filename"), "source_etag",
                                           "_rank"))
    rows = restrict_to_versions(records, pair, VERSION)
    tagged = tag_source(rows, keep_version=True).join(pair_b, ["filename", "source_etag"])
    cells = cubes.surge_cube(tagged, roles, by=("month", "_rank"))
    keys = ["month", "pickup_zone", "hour_of_day", "day_of_week"]
    new = cells.where(F.col("_rank") == 1).select(
        *keys, F.col("median_dollars_per_mile").alias("new_median"),
        F.col("trip_count").alias("new_count"))
    old = cells.where(F.col("_rank") == 2).select(
        *keys, F.col("median_dollars_per_mile").alias("old_median"),
        F.col("trip_count").alias("old_count"))
    g = F.struct(*keys)
    both = new.withColumn("_k", g).join(old.withColumn("_k", g).drop(*keys), "_k", "full")
    both = both.select(*[F.col("_k")[c].alias(c) for c in keys], "old_median", "new_median",
                       "old_count", "new_count")
    differs = (~F.col("old_median").eqNullSafe(F.col("new_median"))) | (
        ~F.col("old_count").eqNullSafe(F.col("new_count")))
    return both.where(differs)


def answer_coverage_over_replay(listings: DataFrame, records: DataFrame) -> DataFrame:
    """How much of the trailing 30 and 90 days published months covered at every
    bucket listing, whose time is the clock, and the latest complete month.

    Trips are counted per version and day once; each listing adds up the days
    of the versions that it shows."""
    rows = distinct_listing(listings)
    clocks = rows.groupBy("snapshot_id").agg(F.max("listed_at").alias("listed_at"))
    known = rows.where(is_drop()).select("snapshot_id", "object_key", "etag", month_from_filename("object_key").alias("month"))
    today = F.to_date("listed_at")
    windows = {"wait": 30, "shared": 90}
    ended = F.add_months(month_start("month"), 1).cast("timestamp_ntz") <= F.col("listed_at")
    months = known.join(clocks, "snapshot_id").groupBy("snapshot_id").agg(
        F.max(F.when(ended, F.col("month"))).alias("surge_month"), F.collect_set("month").alias("months"))
    daily = records.groupBy(F.col("source_file").alias("object_key"), F.col("source_etag").alias("etag"),
                            F.to_date("pickup_datetime").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    within = lambda days: F.col("day").between(F.date_sub(today, days), F.date_sub(today, 1))
    trips = known.join(clocks, "snapshot_id").join(daily, ["object_key", "etag"]).groupBy("snapshot_id").agg(
        *[F.sum(F.when(within(days), F.col("n")).otherwise(0)).alias(f"{name}_trips") for name, days in windows.items()])

    def covered(days: int):
        dates = F.sequence(F.date_sub(today, days), F.date_sub(today, 1))
        return F.size(F.filter(dates, lambda d: F.array_contains(F.coalesce("months", F.array().cast("array<string>")), year_month(d))))

    whole = clocks.join(months, "snapshot_id", "left").join(trips, "snapshot_id", "left")
    figures = [c for name, days in windows.items() for c in (
        covered(days).alias(f"{name}_days"), F.coalesce(f"{name}_trips", F.lit(0)).alias(f"{name}_trips"))]
    return whole.select("snapshot_id", "listed_at", "surge_month", *figures)
