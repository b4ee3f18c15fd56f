"""One pass over trips from which every stored cube follows.

A trip counts in up to five ways: its fare per mile, its wait, its sharing, its
pay and its rush-hour duration.  :func:`trip_measures` turns each trip into one
narrow row with a column for each way, so that trips are scanned once, however
many cubes are built, and a cube reads only its own columns.  Rows pass one by one:
hardly two trips are alike, so adding them up would only fill memory.  Places stay
location ids: when zones are renamed, cubes follow from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.functions.expressions import fare_per_mile, flag_is, gross_fare, hour_of_day, wait_seconds
from tripcube.operators.cubes import once
from tripcube.operators.filters import has_valid_wait, is_priced, is_rush_hour_trip
from tripcube.operators.joins import ZoneRoles, with_both_zones, with_pickup_zone


def trip_measures(trips: DataFrame) -> DataFrame:
    """A row for every tagged trip; a measure is NULL if the trip doesn't count
    for it."""
    return trips.select(
        "filename", "month", "hvfhs_license_num", "PULocationID", "DOLocationID",
        F.to_date("pickup_datetime").alias("pickup_date"), hour_of_day("pickup_datetime").alias("hour_of_day"),
        F.when(is_priced(), fare_per_mile()).alias("dpm"),
        F.when(has_valid_wait(), wait_seconds("request_datetime", "pickup_datetime")).alias("wait_seconds"),
        F.when(is_rush_hour_trip(), F.col("trip_time")).alias("trip_time"),
        flag_is("shared_request_flag").alias("requested"), flag_is("shared_match_flag").alias("matched"),
        gross_fare().alias("gross"), F.col("driver_pay").alias("pay"))


def pickups(measures: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Fares and waits of trips with a known pickup, in the columns that the cubes of
    zones and hours are built from."""
    counted = measures.where("dpm IS NOT NULL OR wait_seconds IS NOT NULL")
    return with_pickup_zone(counted, roles).select(
        "filename", "month", "pickup_zone", F.col("PULocationID").alias("location_id"), "pickup_date", "hour_of_day",
        (F.weekday("pickup_date") + 1).cast("int").alias("day_of_week"), "dpm", "wait_seconds")


def fare_rows(pickups: DataFrame) -> DataFrame:
    """Fares in the columns of :func:`tripcube.operators.cubes.fare_rows` (without boroughs)."""
    return pickups.where("dpm IS NOT NULL").select(
        "filename", "month", "pickup_zone", "location_id", "hour_of_day", "day_of_week", "pickup_date", "dpm", once())


def wait_rows(pickups: DataFrame) -> DataFrame:
    return pickups.where("wait_seconds IS NOT NULL").select(
        "filename", "month", "pickup_zone", "location_id", "pickup_date", "hour_of_day", "wait_seconds", once())


def sharing_rows(measures: DataFrame, roles: ZoneRoles) -> DataFrame:
    return with_both_zones(measures.where("requested OR matched"), roles).select(
        "filename", "month", "pickup_date", "pickup_zone", "dropoff_zone", "requested", "matched", once())


def pay_rows(measures: DataFrame, roles: ZoneRoles) -> DataFrame:
    return measures.select("filename", "month", "hvfhs_license_num", "gross", "pay")


def rush_rows(measures: DataFrame, roles: ZoneRoles) -> DataFrame:
    return with_both_zones(measures.where("trip_time IS NOT NULL"), roles).select(
        "filename", "month", "pickup_borough", "dropoff_borough", "pickup_date", "trip_time", once())
