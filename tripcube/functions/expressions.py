"""Column expressions: calendar parts, waits, money and labels.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the month in a drop name such as fhvhv_tripdata_2024-10.parquet.
MONTH_PATTERN = r"\d{4}-\d{2}"

# Fare parts that add up to the gross fare, in the order they are summed.
GROSS_FARE_PARTS = [
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
]

# Company names of the licensee codes; any other code labels itself.
LICENSEE_NAMES = {"HV0003": "Uber", "HV0005": "Lyft", "HV0004": "Via"}

# Rush hours on weekdays: 07:00-09:59 and 16:00-18:59.
RUSH_HOURS = [7, 8, 9, 16, 17, 18]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_from_filename(filename) -> Column:
    """First YYYY-MM in a drop name; NULL when the name has none."""
    return F.regexp_substr(col(filename), F.lit(MONTH_PATTERN))


def hour_of_day(ts) -> Column:
    return F.hour(col(ts)).cast("int")


def iso_weekday(ts) -> Column:
    """Monday 1 to Sunday 7 (Spark's weekday() is Monday 0)."""
    return (F.weekday(col(ts)) + 1).cast("int")


def year_month(ts) -> Column:
    return F.date_format(col(ts), "yyyy-MM")


def wait_seconds(request, pickup) -> Column:
    """Pickup minus request in seconds, microsecond fractions kept."""
    return F.timestamp_diff("MICROSECOND", col(request), col(pickup)).cast("double") / 1e6


def fare_per_mile(fare="base_passenger_fare", miles="trip_miles") -> Column:
    return F.try_divide(col(fare), col(miles))


def gross_fare() -> Column:
    """Sum of the seven fare parts; NULL when any part is NULL."""
    total = col(GROSS_FARE_PARTS[0])
    for part in GROSS_FARE_PARTS[1:]:
        total = total + col(part)
    return total


def pay_share_pct(pay, gross) -> Column:
    """100 * pay / gross; NULL when gross is 0 or NULL."""
    return F.try_divide(col(pay) * 100.0, col(gross))


def licensee_label(code) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in LICENSEE_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col(code)), col(code))


def is_rush_hour(ts) -> Column:
    """Monday to Friday with the pickup hour in a rush window."""
    return (F.weekday(col(ts)) < 5) & F.hour(col(ts)).isin(*RUSH_HOURS)


def month_start(month) -> Column:
    """First day of a YYYY-MM month; NULL for a malformed month."""
    return F.try_to_date(F.concat(col(month), F.lit("-01")), "yyyy-MM-dd")


def ntz_literal(ts) -> Column:
    """A timestamp without time zone, independent of any session or system
    time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def lookback_start_month(month, days: int) -> Column:
    """Month holding (first day of `month`) minus `days` days."""
    return F.date_format(F.date_sub(month_start(month), days), "yyyy-MM")


def flag_is(c, value: str = "Y") -> Column:
    """Exact flag test; NULL and any other value count as false."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))
