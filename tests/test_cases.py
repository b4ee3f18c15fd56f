"""Hand-computed cases: boundaries, NULLs and the documented quirks of each
question, on tiny tables the tests build."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tripcube import jobs
from tripcube.operators import cubes
from tripcube.operators.joins import ZoneRoles
from tripcube.plans import questions, windows
from tripcube.sources.trips import current_versions, tag_source
from tripcube.sources.zones import scan_zones

from .builders import trip, trips_df, write_tables, zones_df

MON = dt.datetime(2024, 12, 2)  # a Monday


def tagged(spark, rows):
    return tag_source(current_versions(trips_df(spark, rows)))


def roles(spark):
    return ZoneRoles(scan_zones(zones_df(spark)))


def test_interpolated_median_skips_unpriced_trips(spark):
    rows = [trip(base_passenger_fare=f, trip_miles=1.0) for f in (2.0, 4.0, 6.0, 10.0)]
    rows += [trip(trip_miles=0.0), trip(base_passenger_fare=None)]
    cube = cubes.surge_cube(tagged(spark, rows), roles(spark)).collect()
    assert len(cube) == 1
    assert cube[0].median_dollars_per_mile == 5.0 and cube[0].trip_count == 4


def test_ids_sharing_a_name_merge(spark):
    rows = [trip(PULocationID=2, base_passenger_fare=f) for f in (1.0, 2.0, 3.0)]
    rows += [trip(PULocationID=3, base_passenger_fare=10.0)]
    cube = cubes.surge_cube(tagged(spark, rows), roles(spark)).collect()
    assert [(r.pickup_zone, r.median_dollars_per_mile, r.trip_count) for r in cube] == [
        ("Mill Yard", 2.5, 4)]


def test_unknown_dropoff_counts_only_where_dropoff_is_unused(spark):
    rows = [trip(DOLocationID=999, shared_request_flag="Y",
                 pickup=MON.replace(hour=8))]
    t = tagged(spark, rows)
    r = roles(spark)
    assert cubes.surge_cube(t, r).count() == 1
    assert cubes.wait_distribution(t, r).count() == 1
    assert cubes.pay_cube(t).count() == 1
    assert cubes.shared_cube(t, r).count() == 0
    assert cubes.rush_cube(t, r).count() == 0


def test_fractional_and_zero_waits_and_no_negative(spark):
    p = MON.replace(hour=8)
    rows = [
        trip(request_datetime=p.replace(microsecond=750000), pickup=p + dt.timedelta(seconds=2, microseconds=250000)),
        trip(request_datetime=p, pickup=p),
        trip(request_datetime=p + dt.timedelta(seconds=5), pickup=p),
        trip(request_datetime=None, pickup=p),
    ]
    hist = cubes.wait_distribution(tagged(spark, rows), roles(spark)).collect()
    assert sorted(r.wait_seconds for r in hist) == [0.0, 1.5]


def test_wait_percentiles_pool_two_months(spark):
    waits = {"2024-11": [1, 2, 2, 2], "2024-12": [3, 10, 11, 12]}
    rows = []
    for month, ws in waits.items():
        day = dt.datetime(int(month[:4]), int(month[5:]), 5, 8, 15)
        for w in ws:
            rows.append(trip(month=month, pickup=day,
                             request_datetime=day - dt.timedelta(seconds=w)))
    rows.append(trip(month="2024-12", pickup=dt.datetime(2024, 12, 5, 8),
                     request_datetime=dt.datetime(2024, 12, 5, 8, 0, 3)))
    hist = cubes.wait_distribution(tagged(spark, rows), roles(spark))
    r = cubes.wait_hotspots(hist).collect()[0]
    assert (r.p50, r.sample_size, r.start_month, r.end_month) == (2.5, 8, "2024-11", "2024-12")
    assert r.p90 == pytest.approx(11.3)


def test_match_numerator_requested_only_versus_all(spark):
    flags = [("Y", "Y"), ("Y", "N"), ("N", "Y"), ("N", "Y")]
    rows = [trip(shared_request_flag=a, shared_match_flag=b) for a, b in flags]
    t = tagged(spark, rows)
    q3 = questions.shared_match_rate(cubes.shared_cube(t, roles(spark)), min_requests=1).collect()
    assert [(r.match_rate, r.total_requests) for r in q3] == [(0.5, 2)]
    b3 = windows.shared_match_rate_as_of(t, roles(spark), as_of=dt.datetime(2025, 1, 1),
                                         min_requests=1).collect()
    assert [(r.match_rate, r.total_requests) for r in b3] == [(1.5, 2)]


def test_null_fare_part_adds_pay_but_no_gross(spark):
    rows = [trip(base_passenger_fare=20.0, driver_pay=10.0),
            trip(base_passenger_fare=20.0, airport_fee=None, driver_pay=15.0),
            trip(hvfhs_license_num="HV0002")]
    out = {r.hvfhs_license_num: r for r in questions.driver_pay_share(
        cubes.pay_cube(tagged(spark, rows))).collect()}
    assert out["HV0003"].gross_fare == 20.0 and out["HV0003"].driver_pay == 25.0
    assert out["HV0003"].driver_pay_pct == 125.0 and out["HV0003"].company == "Uber"
    assert out["HV0002"].company == "HV0002"
    named = windows.driver_pay_share_named(tagged(spark, rows)).collect()
    assert [r.hvfhs_license_num for r in named] == ["HV0003"]


def test_rush_hour_edges(spark):
    times = [(6, 59), (7, 0), (9, 59), (10, 0), (15, 59), (16, 0), (18, 59), (19, 0)]
    rows = [trip(pickup=MON.replace(hour=h, minute=m), trip_time=100 * i)
            for i, (h, m) in enumerate(times)]
    rows.append(trip(pickup=dt.datetime(2024, 12, 7, 8, 0), trip_time=5))  # Saturday
    kept = cubes.rush_rows(tagged(spark, rows), roles(spark)).collect()
    assert sorted(r.trip_time for r in kept) == [100, 200, 500, 600]


def _rush_month(month, medians):
    return [("Northside", "Southside", month, float(m), 100) for m in medians]


def test_mean_of_medians_and_split(spark):
    rows = [("Northside", "Southside", "2024-09", 100.0, 100),
            ("Northside", "Southside", "2024-10", 200.0, 100),
            ("Northside", "Southside", "2024-11", 400.0, 100),
            ("Northside", "Southside", "2024-12", 400.0, 100)]
    df = spark.createDataFrame(rows, "pickup_borough string, dropoff_borough string, month string, "
                                     "median_time double, sample_size long")
    r = questions.rush_hour_shift(df, min_size=100).collect()[0]
    assert (r.med_1, r.med_2, r.size_1, r.size_2) == (150.0, 400.0, 200, 200)
    one = df.where(F.col("month") == "2024-09")
    assert questions.rush_hour_shift(one, min_size=1).count() == 0
    three = df.where(F.col("month") != "2024-12")
    r3 = questions.rush_hour_shift(three, min_size=1).collect()[0]
    assert (r3.med_1, r3.med_2) == (100.0, 300.0)


def test_zero_baseline_ranks_first_and_thresholds(spark):
    rows = [("A", "B", "2024-09", 0.0, 100), ("A", "B", "2024-10", 5.0, 100),
            ("C", "D", "2024-09", 10.0, 99), ("C", "D", "2024-10", 50.0, 100),
            ("E", "F", "2024-09", 10.0, 100), ("E", "F", "2024-10", 11.0, 100),
            ("N/A", "F", "2024-09", 10.0, 100), ("N/A", "F", "2024-10", 90.0, 100)]
    df = spark.createDataFrame(rows, "pickup_borough string, dropoff_borough string, month string, "
                                     "median_time double, sample_size long")
    out = questions.rush_hour_shift(df, min_size=100).collect()
    assert [(r.pickup_borough, r.pct_change) for r in out] == [("A", None), ("E", pytest.approx(10.0))]


def test_request_threshold_is_inclusive(spark):
    rows = [("2024-12", "X", "Y", 500, 100), ("2024-12", "X", "Z", 499, 400)]
    df = spark.createDataFrame(rows, "month string, pickup_zone string, dropoff_zone string, "
                                     "shared_requests long, shared_matches long")
    out = questions.shared_match_rate(df).collect()
    assert [(r.dropoff_zone, r.total_requests) for r in out] == [("Y", 500)]


def test_lookback_start_months(spark):
    from tripcube.functions.expressions import lookback_start_month

    df = spark.createDataFrame([("2024-12",), ("2025-03",), ("2025-05",)], "m string")
    got = df.select(lookback_start_month("m", 30).alias("a"),
                    lookback_start_month("m", 90).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("2024-11", "2024-09"), ("2025-01", "2024-12"),
                                         ("2025-04", "2025-01")]


def test_stray_pickup_stays_in_its_file_month(spark):
    rows = [trip(month="2024-09", pickup=dt.datetime(2024, 10, 3, 9))]
    cube = cubes.surge_cube(tagged(spark, rows), roles(spark)).collect()
    assert cube[0].month == "2024-09"


def test_superseded_version_is_ignored(spark):
    rows = [trip(month="2024-10", etag='"old"', published=dt.datetime(2024, 11, 1),
                 base_passenger_fare=1.0),
            trip(month="2024-10", etag='"new"', published=dt.datetime(2025, 1, 1),
                 base_passenger_fare=3.0)]
    cube = cubes.surge_cube(tagged(spark, rows), roles(spark)).collect()
    assert [(r.median_dollars_per_mile, r.trip_count) for r in cube] == [(3.0, 1)]


def test_surge_min_trips_threshold(spark):
    rows = [trip(month="2024-11", pickup=dt.datetime(2024, 11, 4, 8)) for _ in range(200)]
    rows += [trip(month="2024-11", pickup=dt.datetime(2024, 11, 4, 9)) for _ in range(199)]
    t = trips_df(spark, rows)
    out = windows.surge_hotspots_as_of(t, tag_source(current_versions(t)), roles(spark),
                                       as_of=dt.datetime(2025, 1, 1)).collect()
    assert [(r.hour_of_day, r.trip_count) for r in out] == [(8, 200)]


def test_rush_shift_exact_uses_true_median_per_half(spark):
    def at(day, t):
        return trip(month="2024-09" if day.month == 9 else "2024-10", pickup=day.replace(hour=8),
                    trip_time=t)
    rows = [at(dt.datetime(2024, 9, 2), 100), at(dt.datetime(2024, 10, 1), 200),
            at(dt.datetime(2024, 10, 2), 300), at(dt.datetime(2024, 10, 3), 400),
            at(dt.datetime(2024, 11, 4), 1000)]
    out = windows.rush_hour_shift_exact(tagged(spark, rows), roles(spark)).collect()
    assert [(r.med_1, r.med_2, r.size_1, r.size_2) for r in out] == [(250.0, 1000.0, 4, 1)]
    assert out[0].pct_change == 300.0


def test_completed_months_boundaries():
    months = ["2024-09", "2024-10", "2024-11", "2024-12", "bad-99"]
    assert windows.completed_months(months, dt.datetime(2024, 12, 1)) == [
        "2024-11", "2024-10", "2024-09"]
    assert windows.completed_months(months, dt.datetime(2024, 11, 30, 23, 59)) == [
        "2024-10", "2024-09"]
    assert windows.completed_months(months, dt.datetime(2025, 1, 1)) == [
        "2024-12", "2024-11", "2024-10", "2024-09"]
    assert windows.completed_months(months, dt.datetime(2024, 9, 30)) == []


def test_zone_drill_down_shows_the_top_zone_of_the_latest_month(spark, tmp_path):
    nov = dt.datetime(2024, 11, 4, 8)  # a Monday
    rows = [trip(base_passenger_fare=f) for f in (4.0, 8.0)]
    rows += [trip(base_passenger_fare=3.0, pickup=MON.replace(hour=20))]
    rows += [trip(PULocationID=2, base_passenger_fare=5.0)]
    rows += [trip("2024-11", PULocationID=2, base_passenger_fare=99.0, pickup=nov)]
    folder = write_tables(spark, str(tmp_path), rows)
    cells = [tuple(r) for r in jobs.surge_cells_for_zone(spark, folder).collect()]
    assert cells == [("Harbor Point", "2024-12", 8, 1, 6.0, 2), ("Harbor Point", "2024-12", 20, 1, 3.0, 1)]
    older = [tuple(r) for r in jobs.surge_cells_for_zone(spark, folder, month="2024-11").collect()]
    assert older == [("Mill Yard", "2024-11", 8, 1, 99.0, 1)]


def test_zone_drill_down_covers_zones_without_a_name(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [trip(PULocationID=5, base_passenger_fare=7.0)])
    cells = [tuple(r) for r in jobs.surge_cells_for_zone(spark, folder).collect()]
    assert cells == [(None, "2024-12", 8, 1, 7.0, 1)]


@pytest.mark.parametrize("job", [jobs.worst_wait_zones, jobs.shared_match_rate])
def test_lookbacks_scan_only_their_own_months(spark, tmp_path, job):
    rows = [trip(month, shared_request_flag="Y") for month in ("2024-12", "2024-11", "2023-03")]
    plan = job(spark, write_tables(spark, str(tmp_path), rows))._jdf.queryExecution().optimizedPlan().toString()
    chosen = {tuple(sorted(re.findall(r"20\d\d-\d\d", names))) for names in re.findall(r"source_file#\d+ IN \(([^)]*)\)", plan)}
    assert ("2024-11", "2024-12") in chosen, plan
