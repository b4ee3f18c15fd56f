"""Row filters each cube applies to its own input; trips are never
de-duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.functions.expressions import flag_is, is_rush_hour


def is_priced() -> Column:
    return F.col("base_passenger_fare").isNotNull() & (F.col("trip_miles") > 0)


def priced_trips(trips: DataFrame) -> DataFrame:
    """A fare is present and the trip has positive miles (zero and negative
    fares stay)."""
    return trips.where(is_priced())


def has_valid_wait() -> Column:
    return F.col("request_datetime").isNotNull() & (F.col("pickup_datetime") >= F.col("request_datetime"))


def valid_waits(trips: DataFrame) -> DataFrame:
    """A request time is present and not after pickup (zero waits stay)."""
    return trips.where(has_valid_wait())


def shared_requests(trips: DataFrame) -> DataFrame:
    """The rider asked to share: flag exactly 'Y'."""
    return trips.where(flag_is("shared_request_flag"))


def is_rush_hour_trip() -> Column:
    return F.col("trip_time").isNotNull() & is_rush_hour("pickup_datetime")


def rush_hour_trips(trips: DataFrame) -> DataFrame:
    """Weekday pickups at 7-9 or 16-18 with a known duration."""
    return trips.where(is_rush_hour_trip())


def pickup_dates_between(trips: DataFrame, start, end_exclusive) -> DataFrame:
    """Pickup date in [start, end_exclusive)."""
    d = F.to_date("pickup_datetime")
    return trips.where((d >= F.lit(start)) & (d < F.lit(end_exclusive)))
