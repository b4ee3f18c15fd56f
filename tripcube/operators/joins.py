"""Zone joins.  The lookup is broadcast only after its size is checked, so a
trip table of any size is joined without a shuffle and a hot pickup
location (an airport) causes no skew; a lookup over the bound falls back to
an ordinary planner-chosen join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.sources.zones import dropoff_role, pickup_role

# Largest dimension table that is broadcast (rows).
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it provably holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


class ZoneRoles:
    """The lookup in pickup and drop-off roles, size-checked once."""

    def __init__(self, zones: DataFrame):
        self.zones = bounded_broadcast(zones)
        self.pickup = pickup_role(self.zones)
        self.dropoff = dropoff_role(self.zones)


def with_pickup_zone(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Adds pickup_zone and pickup_borough; drops trips whose pickup id is
    not in the lookup (NULL ids included)."""
    return trips.join(roles.pickup, "PULocationID", "inner")


def with_both_zones(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Adds pickup and drop-off zone and borough; drops trips unknown at
    either end."""
    return with_pickup_zone(trips, roles).join(roles.dropoff, "DOLocationID", "inner")
