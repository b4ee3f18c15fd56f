"""One table of figures for every month, borough and zone, for dashboards
where a reader clicks from a total down to its parts."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.functions.expressions import fare_per_mile, flag_is, gross_fare, pay_share_pct, wait_seconds
from tripcube.functions.quantiles import exact_percentiles
from tripcube.functions.sums import exact_sum
from tripcube.operators.filters import priced_trips, valid_waits
from tripcube.operators.joins import ZoneRoles, with_pickup_zone

NAMES = ["pickup_borough", "pickup_zone"]
# Level -> the names that tell its groups apart.
LEVELS = {"month": [], "borough": NAMES[:1], "zone": NAMES}
GROUP = ["month", "level", *NAMES]


def _at_level(rows: DataFrame, level: str) -> DataFrame:
    """Rows without the names finer than ``level``."""
    others = [c for c in rows.columns if c not in NAMES]
    names = [(F.col(n) if n in LEVELS[level] else F.lit(None).cast("string")).alias(n) for n in NAMES]
    return rows.select(*others, F.lit(level).alias("level"), *names)


def _at_every_level(make: Callable[[str], DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [make(level) for level in LEVELS])


def _percentiles(trips: DataFrame, value, probs, names) -> DataFrame:
    """Exact percentiles per group of every level.  Each level has tasks of its
    own, so that none holds a value more than once."""
    values = trips.select("month", *NAMES, value.alias("_value"))
    found = _at_every_level(lambda level: exact_percentiles(
        _at_level(values, level), GROUP, "_value", probs, names, count_name=None))
    return found.select(F.struct(*GROUP).alias("_group"), *names)


def dashboard_rollup(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Trips, fares, waits, sharing and pay per month, per borough and per
    zone of pickup.  NULL names form groups of their own; ``level`` tells them
    from totals."""
    known = with_pickup_zone(trips, roles)
    asked, matched = flag_is("shared_request_flag", "Y"), flag_is("shared_match_flag", "Y")
    sums = known.groupBy("month", *NAMES).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(asked).alias("shared_requests"),
        F.count_if(asked & matched).alias("matches"),
        exact_sum(gross_fare()).alias("gross_fare"),
        exact_sum("driver_pay").alias("driver_pay"))
    totals = _at_every_level(lambda level: _at_level(sums, level)).groupBy(*GROUP).agg(
        *[F.sum(c).alias(c) for c in ("trips", "shared_requests", "matches")],
        *[exact_sum(c).alias(c) for c in ("gross_fare", "driver_pay")])
    fares = _percentiles(priced_trips(known), fare_per_mile(), [0.5], ["median_dollars_per_mile"])
    waits = _percentiles(valid_waits(known), wait_seconds("request_datetime", "pickup_datetime"),
                         [0.5, 0.9], ["wait_p50", "wait_p90"])
    # Keys are joined as structs, in which equal NULLs match.
    return (totals.withColumn("_group", F.struct(*GROUP))
            .join(fares, "_group", "left").join(waits, "_group", "left")
            .select("level", "month", *NAMES, "trips", "median_dollars_per_mile", "wait_p50", "wait_p90",
                    "shared_requests",
                    F.try_divide(F.col("matches").cast("double"), F.col("shared_requests")).alias("match_rate"),
                    pay_share_pct("driver_pay", "gross_fare").alias("driver_pay_pct")))
