"""Small hand-made input tables for tests.  All values are invented."""

from __future__ import annotations

import datetime as dt

from tripcube import schemas
from tripcube.sources.tables import table_path

FILE = "fhvhv_tripdata_{}.parquet"


def trip(month="2024-12", etag='"e1"', published=dt.datetime(2025, 1, 5), **cols):
    """One trip_records row with sensible defaults; override any column."""
    pickup = cols.pop("pickup", dt.datetime(2024, 12, 2, 8, 30))  # a Monday
    row = {
        "source_file": FILE.format(month),
        "source_etag": etag,
        "published_at": published,
        "hvfhs_license_num": "HV0003",
        "dispatching_base_num": "B00001",
        "originating_base_num": "B00001",
        "request_datetime": pickup - dt.timedelta(seconds=60),
        "on_scene_datetime": pickup - dt.timedelta(seconds=10),
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + dt.timedelta(seconds=600),
        "PULocationID": 1,
        "DOLocationID": 2,
        "trip_miles": 1.0,
        "trip_time": 600,
        "base_passenger_fare": 10.0,
        "tolls": 0.0,
        "bcf": 0.0,
        "sales_tax": 0.0,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "tips": 0.0,
        "driver_pay": 5.0,
        "shared_request_flag": "N",
        "shared_match_flag": "N",
        "access_a_ride_flag": "N",
        "wav_request_flag": "N",
        "wav_match_flag": "N",
    }
    row.update(cols)
    return row


ZONES = [
    (1, "Northside", "Harbor Point", "Boro Zone"),
    (2, "Southside", "Mill Yard", "Boro Zone"),
    (3, "Southside", "Mill Yard", "Boro Zone"),  # shares its name with id 2
    (4, "N/A", "Outer Field", "N/A"),
    (5, "Eastside", None, None),
]


def trips_df(spark, rows):
    return spark.createDataFrame([tuple(r[f] for f in schemas.TRIP_RECORDS.fieldNames())
                                  for r in rows], schemas.TRIP_RECORDS)


def zones_df(spark, rows=ZONES):
    return spark.createDataFrame(rows, schemas.ZONE_LOOKUP)


def write_tables(spark, folder, trips=None, zones=ZONES, listings=None, ledger=None):
    """Write a data folder the jobs can read."""
    if trips is not None:
        trips_df(spark, trips).coalesce(1).write.mode("overwrite").parquet(
            table_path(folder, "trip_records"))
    zones_df(spark, zones).coalesce(1).write.mode("overwrite").parquet(
        table_path(folder, "zone_lookup"))
    spark.createDataFrame(listings or [], schemas.BUCKET_LISTINGS).coalesce(1).write.mode(
        "overwrite").parquet(table_path(folder, "bucket_listings"))
    spark.createDataFrame(ledger or [], schemas.LEDGER).coalesce(1).write.mode(
        "overwrite").parquet(table_path(folder, "file_ledger"))
    return folder
