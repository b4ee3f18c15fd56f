"""Clock-based windows and the questions answered at a clock reading.

Windows resolve from an ``as_of`` timestamp rather than from the data:
the latest *complete* file month, trailing day windows ``[D - n, D)`` over
pickup dates (D = date of as_of), and the rush-hour half split at the
midpoint of a configured window.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.functions.expressions import month_from_filename, month_start, ntz_literal
from tripcube.functions.quantiles import exact_percentiles
from tripcube.operators import cubes
from tripcube.operators.filters import pickup_dates_between
from tripcube.operators.joins import ZoneRoles
from tripcube.operators.topk import top_k
from tripcube.plans import questions

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
# The configured reporting window for the rush-hour comparison.
RUSH_WINDOW = (dt.date(2024, 9, 1), dt.date(2024, 12, 31))
# Licensees named in the pay-share report, with the months it covers.
NAMED_LICENSEES = ("HV0003", "HV0005", "HV0004")
NAMED_MONTHS = ("2024-09", "2024-12")


def _as_of(as_of) -> dt.datetime:
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    return as_of


def window_midpoint(start: dt.date, end: dt.date) -> dt.date:
    """First day of the second half of the inclusive window [start, end]."""
    return start + dt.timedelta(days=((end - start).days + 1) // 2)


def trailing_days(as_of, days: int) -> tuple[dt.date, dt.date]:
    d = _as_of(as_of).date()
    return d - dt.timedelta(days=days), d


def completed_months(months: list[str], as_of) -> list[str]:
    """Months (YYYY-MM, any order) whose last day has ended at or before
    as_of, newest first."""
    ts = _as_of(as_of)
    done = []
    for m in months:
        if not re.fullmatch(r"\d{4}-\d{2}", m or ""):
            continue
        year, month = int(m[:4]), int(m[5:7])
        if not 1 <= month <= 12:
            continue
        end = dt.datetime(year + month // 12, month % 12 + 1, 1)
        if end <= ts:
            done.append(m)
    return sorted(done, reverse=True)


def completed_month(trips: DataFrame, as_of) -> F.Column:
    """Greatest file month whose last day has ended at or before as_of (a
    scalar column; NULL if none)."""
    ts = ntz_literal(_as_of(as_of))
    m = month_from_filename("source_file")
    ended = F.add_months(month_start(m), 1).cast("timestamp_ntz") <= ts
    return trips.select(m.alias("m"), ended.alias("ended")).distinct().agg(
        F.max(F.when(F.col("ended"), F.col("m")))
    ).scalar()


def resolve_windows(trips: DataFrame, as_of=DEFAULT_AS_OF, rush_window=RUSH_WINDOW,
                    wait_days: int = 30, shared_days: int = 90) -> DataFrame:
    """One row: as_of, surge_month, wait_from, shared_from, window_to, rush_split."""
    ts = _as_of(as_of)
    d = ts.date()
    spark = trips.sparkSession
    one = spark.range(1)
    return one.select(
        ntz_literal(ts).alias("as_of"),
        completed_month(trips, ts).alias("surge_month"),
        F.lit(d - dt.timedelta(days=wait_days)).alias("wait_from"),
        F.lit(d - dt.timedelta(days=shared_days)).alias("shared_from"),
        F.lit(d).alias("window_to"),
        F.lit(window_midpoint(*rush_window)).alias("rush_split"),
    )


def surge_hotspots_as_of(records: DataFrame, trips: DataFrame, roles: ZoneRoles,
                         as_of=DEFAULT_AS_OF, min_trips: int = 200,
                         k: int = 100) -> DataFrame:
    """Surge hotspots of the latest complete month, cells with at least
    ``min_trips`` trips.  ``records`` are all drop versions (for the month
    list), ``trips`` the tagged current versions."""
    month = completed_month(records, as_of)
    cells = cubes.surge_cube(trips.where(F.col("month") == month), roles)
    return top_k(cells.where(F.col("trip_count") >= min_trips), "median_dollars_per_mile", k,
                 ["pickup_zone", "hour_of_day", "day_of_week"]).select(
        "pickup_zone", "hour_of_day", "day_of_week", "median_dollars_per_mile", "trip_count"
    )


def _recent_waits(trips: DataFrame, roles: ZoneRoles, as_of, days: int) -> DataFrame:
    lo, hi = trailing_days(as_of, days)
    return cubes.wait_rows(pickup_dates_between(trips, lo, hi), roles)


def wait_percentiles_grid(trips: DataFrame, roles: ZoneRoles, as_of=DEFAULT_AS_OF,
                          days: int = 30) -> DataFrame:
    """p50 and p90 wait per zone name and pickup hour over trailing days."""
    return exact_percentiles(_recent_waits(trips, roles, as_of, days),
                             ["pickup_zone", "hour_of_day"], "wait_seconds", [0.5, 0.9],
                             ["p50", "p90"], count_name="sample_size")


def wait_percentiles_as_of(trips: DataFrame, roles: ZoneRoles, as_of=DEFAULT_AS_OF,
                           days: int = 30, hour: int = 8, k: int = 25) -> DataFrame:
    """The k zones with the worst p90 wait at ``hour`` over trailing days."""
    rows = _recent_waits(trips, roles, as_of, days).where(F.col("hour_of_day") == hour)
    pct = exact_percentiles(rows, ["pickup_zone"], "wait_seconds", [0.5, 0.9],
                            ["p50", "p90"], count_name="sample_size")
    return top_k(pct, "p90", k, ["pickup_zone"])


def wait_percentiles_from_histogram(hist: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30,
                                    hour: int | None = None) -> DataFrame:
    """Grid percentiles pooled from a stored daily wait histogram."""
    lo, hi = trailing_days(as_of, days)
    rows = hist.where((F.col("pickup_date") >= F.lit(lo)) & (F.col("pickup_date") < F.lit(hi)))
    keys = ["pickup_zone", "hour_of_day"]
    if hour is not None:
        rows, keys = rows.where(F.col("hour_of_day") == hour), ["pickup_zone"]
    return exact_percentiles(rows, keys, "wait_seconds", [0.5, 0.9], ["p50", "p90"],
                             count_name="sample_size", weight="n")


def wait_hotspots_from_histogram(hist: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30,
                                 hour: int = 8, k: int = 25) -> DataFrame:
    """The k zones with the worst p90 wait at ``hour`` over trailing pickup
    days, pooled from a stored daily wait histogram, with the window's days."""
    lo, hi = trailing_days(as_of, days)
    pct = wait_percentiles_from_histogram(hist, as_of, days, hour)
    return top_k(pct, "p90", k, ["pickup_zone"]).select(
        "pickup_zone", "p50", "p90", "sample_size",
        F.lit(lo).alias("window_from"), F.lit(hi).alias("window_to"))


def shared_match_rate_as_of(trips: DataFrame, roles: ZoneRoles, as_of=DEFAULT_AS_OF,
                            days: int = 90, min_requests: int = 500,
                            k: int = 20) -> DataFrame:
    """Match rate over trailing days counting every matched trip (so it can
    exceed 1), for pairs with at least ``min_requests`` requests."""
    lo, hi = trailing_days(as_of, days)
    daily = cubes.daily_shared_cube(pickup_dates_between(trips, lo, hi), roles)
    return shared_rate_from_daily(daily, lo, hi, min_requests, k)


def shared_rate_from_daily(daily: DataFrame, lo, hi, min_requests: int = 500,
                           k: int = 20) -> DataFrame:
    pairs = (
        daily.where((F.col("pickup_date") >= F.lit(lo)) & (F.col("pickup_date") < F.lit(hi)))
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(F.sum("requests").alias("total_requests"),
             F.sum("all_matches").alias("matches"))
        .where(F.col("total_requests") >= min_requests)
        .select("pickup_zone", "dropoff_zone",
                F.try_divide(F.col("matches").cast("double"), F.col("total_requests"))
                .alias("match_rate"),
                F.col("total_requests").cast("long").alias("total_requests"))
    )
    return top_k(pairs, "match_rate", k, ["pickup_zone", "dropoff_zone"])


def driver_pay_share_named(trips: DataFrame, licensees=NAMED_LICENSEES,
                           months=NAMED_MONTHS) -> DataFrame:
    """Pay share for the named licensees over the configured months."""
    kept = trips.where(F.col("hvfhs_license_num").isin(*licensees)
                       & F.col("month").between(months[0], months[1]))
    return questions.driver_pay_share(cubes.pay_cube(kept))


def rush_hour_shift_exact(trips: DataFrame, roles: ZoneRoles, window=RUSH_WINDOW,
                          k: int = 10, min_size: int = 0,
                          drop_unknown: bool = False) -> DataFrame:
    """True median rush-hour duration per borough pair in each half of the
    configured window, and the k largest signed changes (ranked by size)."""
    start, end = window
    split = window_midpoint(start, end)
    rows = cubes.rush_rows(trips, roles)
    rows = rows.where(F.col("pickup_date").between(F.lit(start), F.lit(end))).withColumn(
        "half", F.when(F.col("pickup_date") < F.lit(split), 1).otherwise(2)
    )
    med = exact_percentiles(rows, ["pickup_borough", "dropoff_borough", "half"], "trip_time",
                            [0.5], ["med"], count_name="size")
    return shift_from_half_medians(med, k, min_size, drop_unknown)


def shift_from_half_medians(med: DataFrame, k: int, min_size: int,
                            drop_unknown: bool) -> DataFrame:
    h1, h2 = F.col("half") == 1, F.col("half") == 2
    per = med.groupBy("pickup_borough", "dropoff_borough").agg(
        F.max(F.when(h1, F.col("med"))).alias("med_1"),
        F.max(F.when(h2, F.col("med"))).alias("med_2"),
        F.max(F.when(h1, F.col("size"))).alias("size_1"),
        F.max(F.when(h2, F.col("size"))).alias("size_2"),
    ).where(F.col("size_1").isNotNull() & F.col("size_2").isNotNull()
            & (F.col("size_1") >= min_size) & (F.col("size_2") >= min_size))
    if drop_unknown:
        per = per.where((F.col("pickup_borough") != "N/A") & (F.col("dropoff_borough") != "N/A"))
    out = per.select(
        "pickup_borough", "dropoff_borough", "med_1", "med_2",
        (F.try_divide(F.col("med_2") - F.col("med_1"), F.col("med_1")) * 100).alias("pct_change"),
        F.col("size_1").cast("long").alias("size_1"),
        F.col("size_2").cast("long").alias("size_2"),
    )
    return out.orderBy(F.abs("pct_change").desc_nulls_first(),
                       F.col("pickup_borough").asc_nulls_last(),
                       F.col("dropoff_borough").asc_nulls_last()).limit(k)


def rush_hour_shift_from_histogram(hist: DataFrame, window=RUSH_WINDOW, k: int = 10,
                                   min_size: int = 0, drop_unknown: bool = False) -> DataFrame:
    """The exact shift pooled from a stored daily duration histogram."""
    start, end = window
    split = window_midpoint(start, end)
    rows = hist.where(F.col("pickup_date").between(F.lit(start), F.lit(end))).withColumn(
        "half", F.when(F.col("pickup_date") < F.lit(split), 1).otherwise(2)
    )
    med = exact_percentiles(rows, ["pickup_borough", "dropoff_borough", "half"], "trip_time",
                            [0.5], ["med"], count_name="size", weight="n")
    return shift_from_half_medians(med, k, min_size, drop_unknown)


def surge_cells_for_zone(trips: DataFrame, roles: ZoneRoles, zone: str | None,
                         month: str | None = None) -> DataFrame:
    """Median fare per mile and count for every hour and weekday cell of one
    zone name in a month (default: the zone's latest month).  None stands for
    the zones without a name."""
    zone = F.lit(zone).cast("string")
    rows = cubes.fare_rows(trips, roles).where(F.col("pickup_zone").eqNullSafe(zone))
    m = F.lit(month) if month else rows.agg(F.max("month")).scalar()
    med = exact_percentiles(rows.where(F.col("month") == m), ["hour_of_day", "day_of_week"],
                            "dpm", [0.5], ["median_dollars_per_mile"], count_name="trip_count")
    return med.select(zone.alias("pickup_zone"), m.alias("month"), "hour_of_day",
                      "day_of_week", "median_dollars_per_mile", "trip_count").orderBy(
        "day_of_week", "hour_of_day")
