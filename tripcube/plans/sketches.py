"""Approximate percentiles from mergeable KLL summaries.

Each drop (or pickup day) keeps one compact KLL sketch per cell; any set of
drops or days merges by ``kll_merge_agg`` in any order, so a month, a
trailing window or a whole year is answered without touching trips.  Counts
stay exact.  With k = 2048 the rank error stays far inside 1 % of n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.functions.quantiles import kll_merge, kll_quantile
from tripcube.plans.windows import DEFAULT_AS_OF, trailing_days


def surge_from_sketches(sketches: DataFrame) -> DataFrame:
    """Approximate median fare per mile per month and surge cell."""
    merged = sketches.groupBy("month", "pickup_zone", "hour_of_day", "day_of_week").agg(
        kll_merge("sketch").alias("_s"), F.sum("trip_count").alias("trip_count"))
    return merged.select("month", "pickup_zone", "hour_of_day", "day_of_week",
                         kll_quantile("_s", 0.5).alias("approx_median"),
                         F.col("trip_count").cast("long").alias("trip_count"))


def wait_grid_from_sketches(daily: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Approximate p50 and p90 wait per zone and hour over trailing days."""
    lo, hi = trailing_days(as_of, days)
    merged = daily.where((F.col("pickup_date") >= F.lit(lo)) & (F.col("pickup_date") < F.lit(hi))
                         ).groupBy("pickup_zone", "hour_of_day").agg(
        kll_merge("sketch").alias("_s"), F.sum("sample_size").alias("sample_size"))
    return merged.select("pickup_zone", "hour_of_day",
                         kll_quantile("_s", 0.5).alias("approx_p50"),
                         kll_quantile("_s", 0.9).alias("approx_p90"),
                         F.col("sample_size").cast("long").alias("sample_size"))


def rush_from_sketches(sketches: DataFrame) -> DataFrame:
    """Approximate median rush-hour duration per month and borough pair."""
    merged = sketches.groupBy("month", "pickup_borough", "dropoff_borough").agg(
        kll_merge("sketch").alias("_s"), F.sum("sample_size").alias("sample_size"))
    return merged.select("month", "pickup_borough", "dropoff_borough",
                         kll_quantile("_s", 0.5).alias("approx_median"),
                         F.col("sample_size").cast("long").alias("sample_size"))
