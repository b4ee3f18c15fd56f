"""Cube builders: tagged trips (filename, month, trip columns) in, one
pre-aggregated table out.  They do no I/O, so the same code fills the
warehouse during a refresh and answers a question straight from trips.

Every builder groups on the month (or the file, which names the month), so
the warehouse can store each cube partitioned by month and replace one month
without touching the others.  Counts and sums use partial aggregation before
the shuffle; medians and percentiles use the bucketed exact method in
:mod:`tripcube.functions.quantiles` or are kept as exact (value, n)
histograms that any later window can pool.

A builder has two steps: the rows of trips that count for it, and a cube from
such rows.  A refresh takes the rows of all cubes from one pass over the trips
(:mod:`tripcube.operators.measures`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.functions.expressions import (
    fare_per_mile,
    flag_is,
    gross_fare,
    hour_of_day,
    iso_weekday,
    lookback_start_month,
    wait_seconds,
)
from tripcube.functions.quantiles import exact_percentiles, kll_sketch, percentiles_in_place
from tripcube.functions.sums import exact_sum
from tripcube.operators.filters import (
    priced_trips,
    rush_hour_trips,
    shared_requests,
    valid_waits,
)
from tripcube.operators.joins import ZoneRoles, with_both_zones, with_pickup_zone
from tripcube.operators.topk import top_k

SURGE_CELL = ["pickup_zone", "hour_of_day", "day_of_week"]


def once():
    """The number of a row that stands for itself."""
    return F.lit(1).cast("bigint").alias("n")


# ------------------------------------------------------------ fare per mile
def fare_rows(trips: DataFrame, roles: ZoneRoles, extra: Sequence[str] = ()) -> DataFrame:
    """Priced trips with a known pickup: cell columns and ``dpm`` (plus any
    ``extra`` trip columns)."""
    t = with_pickup_zone(priced_trips(trips), roles)
    return t.select(
        *extra,
        "filename",
        "month",
        "pickup_zone",
        "pickup_borough",
        F.col("PULocationID").alias("location_id"),
        hour_of_day("pickup_datetime").alias("hour_of_day"),
        iso_weekday("pickup_datetime").alias("day_of_week"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        fare_per_mile().alias("dpm"),
        once(),
    )


def fare_distribution(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Every fare-per-mile value per drop, pickup location, hour and ISO
    weekday, kept as an array so exact medians stay possible."""
    return (
        fare_rows(trips, roles)
        .groupBy("filename", "month", "pickup_zone", "pickup_borough", "location_id",
                 "hour_of_day", "day_of_week")
        .agg(F.array_sort(F.collect_list("dpm")).alias("dpm_values"))
        .select("filename", "pickup_zone", "pickup_borough", "location_id", "hour_of_day",
                "day_of_week", "dpm_values", "month")
    )


def surge_cube(trips: DataFrame, roles: ZoneRoles,
               by: Sequence[str] = ("month",)) -> DataFrame:
    """Exact median fare per mile and trip count per month (or other ``by``
    columns), pickup zone name, hour and ISO weekday."""
    extra = [c for c in by if c not in ("filename", "month")]
    return surge_medians(fare_rows(trips, roles, extra), by)


def surge_medians(rows: DataFrame, by: Sequence[str] = ("month",)) -> DataFrame:
    med = exact_percentiles(rows, list(by) + SURGE_CELL, "dpm", [0.5],
                            ["median_dollars_per_mile"], count_name="trip_count", weight="n")
    return med.select(*SURGE_CELL, "median_dollars_per_mile", "trip_count", *by)


def surge_medians_in_place(rows: DataFrame) -> DataFrame:
    """:func:`surge_medians` of fares that were dealt out by month, hour and zone.  Fares
    sorted by those, weekday and ``dpm`` are not sorted again."""
    med = percentiles_in_place(rows, ["month", "hour_of_day", "pickup_zone", "day_of_week"], "dpm", [0.5],
                               ["median_dollars_per_mile"], "trip_count")
    return med.select(*SURGE_CELL, "median_dollars_per_mile", "trip_count", "month")


def daily_fare_histogram(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Exact (dollars_per_mile, n) histogram per file month, pickup date, zone
    name and hour: medians over any dates, without a row that grows."""
    return fares_by_day(fare_rows(trips, roles))


def fares_by_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month", "pickup_date", "pickup_zone", "hour_of_day",
                        F.col("dpm").alias("dollars_per_mile")).agg(F.sum("n").alias("n"))


def surge_sketches(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Mergeable KLL summary of fare per mile per drop and surge cell, with
    the exact count; months merge these in any order."""
    return fare_summaries(fare_rows(trips, roles))


def fare_summaries(rows: DataFrame) -> DataFrame:
    # Keys in the order in which a refresh has its rows: what is in order sorts fast.
    return rows.groupBy("month", "hour_of_day", "pickup_zone", "day_of_week", "filename").agg(
        kll_sketch("dpm").alias("sketch"), F.count("dpm").alias("trip_count"))


# ------------------------------------------------------------------ waits
def wait_rows(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    t = with_pickup_zone(valid_waits(trips), roles)
    return t.select(
        "filename",
        "month",
        "pickup_zone",
        F.col("PULocationID").alias("location_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        hour_of_day("pickup_datetime").alias("hour_of_day"),
        wait_seconds("request_datetime", "pickup_datetime").alias("wait_seconds"),
        once(),
    )


def wait_distribution(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Exact (wait_seconds, n) histogram per drop, pickup location and hour."""
    return waits_by_drop(wait_rows(trips, roles))


def waits_by_drop(rows: DataFrame) -> DataFrame:
    return rows.groupBy("filename", "month", "pickup_zone", "location_id", "hour_of_day",
                        "wait_seconds").agg(F.sum("n").alias("n"))


def daily_wait_histogram(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Exact (wait_seconds, n) histogram per file month, pickup date, zone
    name and hour: trailing-day percentiles for any clock reading."""
    return waits_by_day(wait_rows(trips, roles))


def waits_by_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month", "pickup_date", "pickup_zone", "hour_of_day",
                        "wait_seconds").agg(F.sum("n").alias("n"))


def daily_wait_sketches(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Mergeable KLL summary of waits per file month, pickup date, zone name
    and hour, with exact sample sizes."""
    return wait_summaries(wait_rows(trips, roles))


def wait_summaries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month", "hour_of_day", "pickup_zone", "pickup_date").agg(
        kll_sketch("wait_seconds").alias("sketch"), F.count("wait_seconds").alias("sample_size"))


def wait_hotspots(hist: DataFrame, lookback_days: int = 30, hour: int = 8,
                  k: int = 25, end_month: str | None = None) -> DataFrame:
    """The worst ``k`` pickup zones by p90 wait at ``hour`` over the files of
    a month lookback, with the window's bounds.

    ``hist`` is a wait histogram with month, pickup_zone, hour_of_day,
    wait_seconds and n.  The window ends at the greatest month with any wait
    and starts at the month holding its first day minus ``lookback_days``;
    a caller that already knows the end month passes it."""
    end_month = F.lit(end_month) if end_month else hist.agg(F.max("month")).scalar()
    start_month = lookback_start_month(end_month, lookback_days)
    pooled = hist.where(
        (F.col("hour_of_day") == hour) & F.col("month").between(start_month, end_month)
    )
    pct = exact_percentiles(pooled, ["pickup_zone"], "wait_seconds", [0.5, 0.9],
                            ["p50", "p90"], count_name="sample_size", weight="n")
    best = top_k(pct, "p90", k, ["pickup_zone"])
    return best.select(
        "pickup_zone", "p50", "p90", "sample_size",
        start_month.alias("start_month"), end_month.alias("end_month"),
    )


# ---------------------------------------------------------------- sharing
def shared_cube(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Shared requests and the matches among them per drop and directed
    zone-name pair; pairs without requests have no row."""
    return sharing_by_drop(sharing_rows(shared_requests(trips), roles))


def sharing_rows(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    return with_both_zones(trips, roles).select(
        "filename", "month", F.to_date("pickup_datetime").alias("pickup_date"), "pickup_zone", "dropoff_zone",
        flag_is("shared_request_flag").alias("requested"), flag_is("shared_match_flag").alias("matched"), once())


def counted_if(condition):
    """Trips in rows that meet ``condition`` (an aggregate)."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def sharing_by_drop(rows: DataFrame) -> DataFrame:
    return rows.where("requested").groupBy("filename", "month", "pickup_zone", "dropoff_zone").agg(
        F.sum("n").alias("shared_requests"), counted_if(F.col("matched")).alias("shared_matches"))


def daily_shared_cube(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Requests, matches among requests and all matches per file month,
    pickup date and zone-name pair (rows with any non-zero count)."""
    return sharing_by_day(sharing_rows(trips, roles))


def sharing_by_day(rows: DataFrame) -> DataFrame:
    asked, matched = F.col("requested"), F.col("matched")
    return rows.where(asked | matched).groupBy("month", "pickup_date", "pickup_zone", "dropoff_zone").agg(
        counted_if(asked).alias("requests"), counted_if(asked & matched).alias("requested_matches"),
        counted_if(matched).alias("all_matches"))


# -------------------------------------------------------------------- pay
def pay_cube(trips: DataFrame) -> DataFrame:
    """Gross fare and driver pay per drop and licensee over every row; a row
    with any NULL fare part adds pay but no gross."""
    return pay_by_drop(trips.select("filename", "month", "hvfhs_license_num", gross_fare().alias("gross"),
                                    F.col("driver_pay").alias("pay")))


def pay_by_drop(rows: DataFrame) -> DataFrame:
    return rows.groupBy("filename", "month", "hvfhs_license_num").agg(
        exact_sum("gross").alias("total_gross_fare"), exact_sum("pay").alias("total_driver_pay"))


# ------------------------------------------------------------- rush hour
def rush_rows(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    t = with_both_zones(rush_hour_trips(trips), roles)
    return t.select(
        "filename",
        "month",
        "pickup_borough",
        "dropoff_borough",
        F.to_date("pickup_datetime").alias("pickup_date"),
        "trip_time",
        once(),
    )


def rush_cube(trips: DataFrame, roles: ZoneRoles,
              by: Sequence[str] = ("filename", "month")) -> DataFrame:
    """Exact median weekday rush-hour duration and sample size per drop (or
    other ``by`` columns) and borough pair."""
    return rush_medians(rush_rows(trips, roles), by)


def rush_medians(rows: DataFrame, by: Sequence[str] = ("filename", "month")) -> DataFrame:
    return exact_percentiles(rows, [*by, "pickup_borough", "dropoff_borough"], "trip_time", [0.5],
                             ["median_time"], count_name="sample_size", weight="n")


def daily_duration_histogram(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Exact (trip_time, n) histogram per file month, pickup date and
    borough pair for weekday rush-hour trips."""
    return durations_by_day(rush_rows(trips, roles))


def durations_by_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month", "pickup_date", "pickup_borough", "dropoff_borough",
                        "trip_time").agg(F.sum("n").alias("n"))


def rush_sketches(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Mergeable KLL summary of rush-hour durations per drop and borough pair."""
    return duration_summaries(rush_rows(trips, roles))


def duration_summaries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month", "filename", "pickup_borough", "dropoff_borough").agg(
        kll_sketch("trip_time").alias("sketch"), F.count("trip_time").alias("sample_size"))
