"""The five questions, answered from cubes.

Each takes a cube DataFrame (freshly built from trips, or read back from the
warehouse) and returns the answer; thresholds and k are arguments.  The
windows hang off the data: the latest month present in the cube.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.functions.expressions import licensee_label, lookback_start_month, pay_share_pct
from tripcube.functions.sums import exact_sum
from tripcube.operators.topk import sort_small, top_k


def surge_hotspots(surge: DataFrame, k: int = 100, month: str | None = None) -> DataFrame:
    """The k cells of the latest month (or ``month``) with the highest
    median fare per mile; no minimum count."""
    latest = F.lit(month) if month else surge.agg(F.max("month")).scalar()
    cells = surge.where(F.col("month") == latest)
    return top_k(cells, "median_dollars_per_mile", k,
                 ["pickup_zone", "hour_of_day", "day_of_week"]).select(
        "pickup_zone", "hour_of_day", "day_of_week", "median_dollars_per_mile", "trip_count"
    )


def worst_wait_zones(hotspots: DataFrame) -> DataFrame:
    """The cached worst-wait zones, worst first."""
    return sort_small(hotspots, [F.col("p90").desc_nulls_last(),
                                 F.col("pickup_zone").asc_nulls_last()]).select(
        "pickup_zone", "p50", "p90", "sample_size")


def shared_match_rate(shared: DataFrame, lookback_days: int = 90, min_requests: int = 500,
                      k: int = 20, end_month: str | None = None) -> DataFrame:
    """Directed zone pairs with the highest matches / requests over the
    files of a month lookback ending at the latest month (or ``end_month``),
    with at least ``min_requests`` requests."""
    end = F.lit(end_month) if end_month else shared.agg(F.max("month")).scalar()
    start = lookback_start_month(end, lookback_days)
    pairs = (
        shared.where(F.col("month").between(start, end))
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(F.sum("shared_requests").alias("total_requests"),
             F.sum("shared_matches").alias("matches"))
        .where(F.col("total_requests") >= min_requests)
        .select("pickup_zone", "dropoff_zone",
                F.try_divide(F.col("matches").cast("double"), F.col("total_requests"))
                .alias("match_rate"),
                F.col("total_requests").cast("long").alias("total_requests"))
    )
    return top_k(pairs, "match_rate", k, ["pickup_zone", "dropoff_zone"])


def driver_pay_share(pay: DataFrame) -> DataFrame:
    """Gross fare, driver pay and pay share per month and licensee."""
    per = pay.groupBy("month", "hvfhs_license_num").agg(
        exact_sum("total_gross_fare").alias("gross_fare"),
        exact_sum("total_driver_pay").alias("driver_pay"),
    )
    return sort_small(
        per.select(
            "month",
            "hvfhs_license_num",
            licensee_label("hvfhs_license_num").alias("company"),
            "gross_fare",
            "driver_pay",
            pay_share_pct("driver_pay", "gross_fare").alias("driver_pay_pct"),
        ),
        [F.col("month").asc_nulls_last(), F.col("hvfhs_license_num").asc_nulls_last()],
    )


def split_month(months: DataFrame) -> F.Column:
    """Element floor(n / 2) of the sorted distinct months (a scalar)."""
    arr = F.sort_array(F.collect_set("month"))
    return months.agg(F.get(arr, F.floor(F.size(arr) / 2).cast("int"))).scalar()


def rush_hour_shift(rush: DataFrame, min_size: int = 100, k: int = 10,
                    drop_unknown: bool = True, split: str | None = None) -> DataFrame:
    """Borough pairs whose rush-hour duration changed most between the first
    and second half of the months present.

    ``rush`` has month, pickup_borough, dropoff_borough, median_time and
    sample_size per month.  A half's duration is the unweighted mean of its
    monthly medians; its size is the sum of counts.  ``split`` (the first
    month of the second half) is derived from the months present unless
    given."""
    split = F.lit(split) if split else split_month(rush)
    half1 = F.col("month") < split
    per = rush.groupBy("pickup_borough", "dropoff_borough").agg(
        F.avg(F.when(half1, F.col("median_time"))).alias("med_1"),
        F.avg(F.when(~half1, F.col("median_time"))).alias("med_2"),
        F.sum(F.when(half1, F.col("sample_size"))).alias("size_1"),
        F.sum(F.when(~half1, F.col("sample_size"))).alias("size_2"),
    )
    kept = per.where(
        F.col("size_1").isNotNull() & F.col("size_2").isNotNull()
        & (F.col("size_1") >= min_size) & (F.col("size_2") >= min_size)
    )
    if drop_unknown:
        kept = kept.where((F.col("pickup_borough") != "N/A") & (F.col("dropoff_borough") != "N/A"))
    out = kept.select(
        "pickup_borough", "dropoff_borough", "med_1", "med_2",
        F.abs(F.try_divide(F.col("med_2") - F.col("med_1"), F.col("med_1")) * 100).alias("pct_change"),
        F.col("size_1").cast("long").alias("size_1"),
        F.col("size_2").cast("long").alias("size_2"),
    )
    return top_k(out, "pct_change", k, ["pickup_borough", "dropoff_borough"], nulls_first=True)
