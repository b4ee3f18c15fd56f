"""Refreshing from real drop files in a folder: the folder listing and the
trip reader agree on versions, and a rewritten drop is picked up."""

import datetime as dt
import time

from tripcube import schemas
from tripcube.operators.joins import ZoneRoles
from tripcube.plans import refresh
from tripcube.sources.listings import listing_from_folder
from tripcube.sources.trips import read_drop_files
from tripcube.sources.warehouse import Warehouse
from tripcube.sources.zones import scan_zones

from .builders import trip, zones_df


def write_drop(spark, folder, month, fare):
    day = dt.datetime(int(month[:4]), int(month[5:]), 3, 8)
    rows = [trip(month=month, pickup=day, base_passenger_fare=fare + i) for i in range(3)]
    df = spark.createDataFrame([tuple(r[c] for c in schemas.TRIP_COLUMN_NAMES) for r in rows],
                               schemas.TRIP_DROP)
    pdf = df.toPandas()
    pdf.to_parquet(f"{folder}/fhvhv_tripdata_{month}.parquet", index=False,
                   coerce_timestamps="us", allow_truncated_timestamps=True)


def test_refresh_from_folder_of_drops(spark, scratch):
    drops = f"{scratch}/bucket"
    import os
    os.makedirs(drops)
    write_drop(spark, drops, "2024-09", 10.0)
    write_drop(spark, drops, "2024-10", 20.0)
    roles = ZoneRoles(scan_zones(zones_df(spark)))
    wh = Warehouse(spark, f"{scratch}/wh")

    listing = listing_from_folder(spark, drops, 1)
    records = read_drop_files(spark, drops)
    done = refresh.refresh_cycle(wh, listing, records, roles)
    assert sorted(f for f, _ in done) == ["fhvhv_tripdata_2024-09.parquet",
                                          "fhvhv_tripdata_2024-10.parquet"]
    gross = {r.month: r.total_gross_fare for r in wh.cube("pay_cube").collect()}
    assert gross == {"2024-09": 33.0, "2024-10": 63.0}

    time.sleep(1.1)  # a republished file gets a new modification time
    write_drop(spark, drops, "2024-10", 40.0)
    listing = listing_from_folder(spark, drops, 2)
    records = read_drop_files(spark, drops)
    done = refresh.refresh_cycle(wh, listing, records, roles)
    assert [f for f, _ in done] == ["fhvhv_tripdata_2024-10.parquet"]
    gross = {r.month: r.total_gross_fare for r in wh.cube("pay_cube").collect()}
    assert gross == {"2024-09": 33.0, "2024-10": 123.0}
