"""Declared schemas for every input, cube and answer.

Inputs are never read with type inference: a drop whose footer disagrees with
these types fails loudly instead of silently changing a cube's types.
"""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()
B = T.BooleanType()


def struct_of(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 24 trip columns of a monthly drop, in drop order.
TRIP_COLUMNS = [
    ("hvfhs_license_num", S),
    ("dispatching_base_num", S),
    ("originating_base_num", S),
    ("request_datetime", TS),
    ("on_scene_datetime", TS),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("PULocationID", I),
    ("DOLocationID", I),
    ("trip_miles", D),
    ("trip_time", L),
    ("base_passenger_fare", D),
    ("tolls", D),
    ("bcf", D),
    ("sales_tax", D),
    ("congestion_surcharge", D),
    ("airport_fee", D),
    ("tips", D),
    ("driver_pay", D),
    ("shared_request_flag", S),
    ("shared_match_flag", S),
    ("access_a_ride_flag", S),
    ("wav_request_flag", S),
    ("wav_match_flag", S),
]
TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]

# One monthly drop file as published.
TRIP_DROP = struct_of(*TRIP_COLUMNS)

# Every published version of every drop in one table, keyed by
# (source_file, source_etag).
TRIP_RECORDS = struct_of(
    ("source_file", S), ("source_etag", S), ("published_at", TS), *TRIP_COLUMNS
)

# Trips tagged with the drop they came from.
SCANNED_TRIPS = struct_of(("filename", S), ("month", S), *TRIP_COLUMNS)

ZONE_LOOKUP = struct_of(
    ("LocationID", I), ("Borough", S), ("Zone", S), ("service_zone", S)
)
ZONES = struct_of(
    ("location_id", I), ("borough", S), ("zone", S), ("service_zone", S)
)

BUCKET_LISTINGS = struct_of(
    ("snapshot_id", L),
    ("listed_at", TS),
    ("object_key", S),
    ("etag", S),
    ("size_bytes", L),
    ("last_modified", TS),
)
DROPS = struct_of(
    ("filename", S), ("month", S), ("etag", S), ("size_bytes", L), ("last_modified", TS)
)
# The text lines of every published version of the zone lookup file.
LOOKUP_LINES = struct_of(("etag", S), ("published_at", TS), ("line_no", L), ("line", S))
LEDGER = struct_of(("filename", S), ("etag", S), ("processed_at", TS))
PENDING = struct_of(("filename", S), ("etag", S), ("reason", S))

# ----------------------------------------------------------------- cubes
FARE_DISTRIBUTION = struct_of(
    ("filename", S),
    ("pickup_zone", S),
    ("pickup_borough", S),
    ("location_id", I),
    ("hour_of_day", I),
    ("day_of_week", I),
    ("dpm_values", T.ArrayType(D)),
    ("month", S),
)
SURGE_CUBE = struct_of(
    ("pickup_zone", S),
    ("hour_of_day", I),
    ("day_of_week", I),
    ("median_dollars_per_mile", D),
    ("trip_count", L),
    ("month", S),
)
DAILY_FARE_HISTOGRAM = struct_of(
    ("month", S),
    ("pickup_date", DT),
    ("pickup_zone", S),
    ("hour_of_day", I),
    ("dollars_per_mile", D),
    ("n", L),
)
WAIT_DISTRIBUTION = struct_of(
    ("filename", S),
    ("month", S),
    ("pickup_zone", S),
    ("location_id", I),
    ("hour_of_day", I),
    ("wait_seconds", D),
    ("n", L),
)
WAIT_HOTSPOTS = struct_of(
    ("pickup_zone", S),
    ("p50", D),
    ("p90", D),
    ("sample_size", L),
    ("start_month", S),
    ("end_month", S),
)
RECENT_WAIT_HOTSPOTS = struct_of(
    ("pickup_zone", S),
    ("p50", D),
    ("p90", D),
    ("sample_size", L),
    ("window_from", DT),
    ("window_to", DT),
)
# All five answers in one table; a question leaves the columns of others NULL.
ANSWERS = struct_of(
    ("question", S),
    ("month", S),
    ("hvfhs_license_num", S),
    ("company", S),
    ("gross_fare", D),
    ("driver_pay", D),
    ("driver_pay_pct", D),
    ("pickup_zone", S),
    ("dropoff_zone", S),
    ("hour_of_day", I),
    ("day_of_week", I),
    ("median_dollars_per_mile", D),
    ("trip_count", L),
    ("p50", D),
    ("p90", D),
    ("sample_size", L),
    ("match_rate", D),
    ("total_requests", L),
    ("pickup_borough", S),
    ("dropoff_borough", S),
    ("med_1", D),
    ("med_2", D),
    ("pct_change", D),
    ("size_1", L),
    ("size_2", L),
)
SHARED_CUBE = struct_of(
    ("filename", S),
    ("month", S),
    ("pickup_zone", S),
    ("dropoff_zone", S),
    ("shared_requests", L),
    ("shared_matches", L),
)
PAY_CUBE = struct_of(
    ("filename", S),
    ("month", S),
    ("hvfhs_license_num", S),
    ("total_gross_fare", D),
    ("total_driver_pay", D),
)
RUSH_CUBE = struct_of(
    ("filename", S),
    ("month", S),
    ("pickup_borough", S),
    ("dropoff_borough", S),
    ("median_time", D),
    ("sample_size", L),
)
DAILY_WAIT_HISTOGRAM = struct_of(
    ("month", S),
    ("pickup_date", DT),
    ("pickup_zone", S),
    ("hour_of_day", I),
    ("wait_seconds", D),
    ("n", L),
)
DAILY_SHARED_CUBE = struct_of(
    ("month", S),
    ("pickup_date", DT),
    ("pickup_zone", S),
    ("dropoff_zone", S),
    ("requests", L),
    ("requested_matches", L),
    ("all_matches", L),
)
DAILY_DURATION_HISTOGRAM = struct_of(
    ("month", S),
    ("pickup_date", DT),
    ("pickup_borough", S),
    ("dropoff_borough", S),
    ("trip_time", L),
    ("n", L),
)
SURGE_SKETCH = struct_of(
    ("month", S),
    ("filename", S),
    ("pickup_zone", S),
    ("hour_of_day", I),
    ("day_of_week", I),
    ("sketch", T.BinaryType()),
    ("trip_count", L),
)
