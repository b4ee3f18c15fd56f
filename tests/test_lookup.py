"""The published zone lookup, the warehouse that follows it, and answers served
from stored cubes."""

import datetime as dt

from tripcube import jobs, schemas
from .compare import same_rows
from tripcube.sources.tables import table_path
from tripcube.sources.zones import read_lookup_csv

from .builders import FILE, ZONES, trip, write_tables

T0 = dt.datetime(2025, 1, 1)
LOOKUP = "taxi_zone_lookup.csv"
HEADER = "LocationID,Borough,Zone,service_zone"
# An invented file with quotes, commas, white space and an empty field.
LINES = [HEADER, '1,Northside,"Harbor ""Old"" Point, East",Boro Zone', "2,N/A, Mill Yard ,", "3,Eastside,Énd,X"]
PARSED = [(1, "Northside", 'Harbor "Old" Point, East', "Boro Zone"), (2, "N/A", " Mill Yard ", None),
          (3, "Eastside", "Énd", "X")]


def write_lines(spark, folder, versions):
    rows = [(etag, T0 + dt.timedelta(days=day), i, line) for day, (etag, lines) in enumerate(versions)
            for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows[::-1], schemas.LOOKUP_LINES).write.mode("overwrite").parquet(
        table_path(folder, "lookup_lines"))


def write_ledger(spark, folder, rows):
    spark.createDataFrame([(name, etag, T0) for name, etag in rows], schemas.LEDGER).write.mode(
        "overwrite").parquet(table_path(folder, "tracked_ledger"))


def listing(snapshot, objects):
    return [(snapshot, T0, key, etag, 1, T0) for key, etag in objects]


def test_lookup_lines_of_the_last_version(spark, scratch):
    write_lines(spark, scratch, [("old", [HEADER, "9,A,B,C"]), ("new", LINES)])
    assert sorted(map(tuple, jobs.load_zone_lookup_csv(spark, scratch).collect())) == PARSED


def test_lookup_file(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("\n".join(LINES) + "\n", encoding="utf-8")
    assert sorted(map(tuple, read_lookup_csv(spark, str(tmp_path / "zones.csv")).collect())) == PARSED


def test_stored_warehouse_rebuilds_only_pending_months(spark, scratch):
    sep, octo = FILE.format("2024-09"), FILE.format("2024-10")
    trips = ([trip("2024-09", '"s"')] * 2 + [trip("2024-10", '"old"')]
             + [trip("2024-10", '"new"', base_passenger_fare=30.0, shared_request_flag="Y")] * 3)
    write_tables(spark, scratch, trips, listings=listing(1, [(sep, '"s"'), (octo, '"new"'), (LOOKUP, '"z"')]))
    write_ledger(spark, scratch, [(sep, '"s"'), (octo, '"old"'), (LOOKUP, '"z"')])
    root = f"{scratch}/warehouse"
    first = sorted(map(tuple, jobs.refresh_stored_warehouse(spark, scratch, root).collect()))
    assert first == [("2024-09", False, 2, 2, 2, 0, 2, 20.0, 10.0), ("2024-10", True, 3, 3, 3, 3, 3, 90.0, 15.0)]
    run = jobs.Warehouse(spark, root).ledger_run()
    again = sorted(map(tuple, jobs.refresh_stored_warehouse(spark, scratch, root).collect()))
    assert [r[1] for r in again] == [False, False] and [r[2:] for r in again] == [r[2:] for r in first]
    assert jobs.Warehouse(spark, root).ledger_run() == run


def test_republished_lookup_renames_every_month_once(spark, scratch):
    write_tables(spark, scratch, [trip("2024-09", '"s"'), trip("2024-10", '"o"')])
    write_ledger(spark, scratch, [(FILE.format("2024-09"), '"s"'), (LOOKUP, "old")])
    write_lines(spark, scratch, [("old", [HEADER, "1,A,Before,C"]), ("new", [HEADER, "1,A,After,C"])])
    root = f"{scratch}/warehouse"
    cells = jobs.apply_republished_lookup(spark, scratch, root).collect()
    assert sorted((c.month, c.pickup_zone, c.median_dollars_per_mile) for c in cells) == [
        ("2024-09", "After", 10.0), ("2024-10", "After", 10.0)]
    assert jobs.apply_republished_lookup(spark, scratch, root).count() == 0


def test_served_answers_show_the_corrected_fares(spark, scratch):
    name = FILE.format("2024-10")
    trips = [trip("2024-10", '"old"')] * 2 + [trip("2024-10", '"new"', base_passenger_fare=30.0)] * 2
    write_tables(spark, scratch, trips, zones=ZONES, listings=listing(1, [(name, '"new"')]),
                 ledger=[(name, '"old"', T0)])
    rows = jobs.serve_answers_after_refresh(spark, scratch).collect()
    by_question = {r.question: r for r in rows}
    assert len(rows) == 3 and set(by_question) == {"surge_hotspots", "worst_wait_zones", "driver_pay_share"}
    assert by_question["surge_hotspots"].median_dollars_per_mile == 30.0
    assert by_question["driver_pay_share"].gross_fare == 60.0
    assert by_question["worst_wait_zones"].p90 == 60.0


def test_fare_histogram_gives_the_medians_of_the_surge_cube(spark, test_data_root):
    from pyspark.sql import functions as F

    from tripcube.functions.quantiles import exact_percentiles
    folder = f"{test_data_root}/sf0.001"
    cells = ["pickup_zone", "hour_of_day", "day_of_week", "month"]
    hist = jobs.daily_fare_histogram(spark, folder).withColumn("day_of_week", F.weekday("pickup_date") + 1)
    got = exact_percentiles(hist, cells, "dollars_per_mile", [0.5], ["median"], weight="n")
    cube = jobs.surge_cube(spark, folder).select(*cells, "median_dollars_per_mile", "trip_count")
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in cube.collect()])[0]
