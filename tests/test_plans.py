"""Plan checks: zone joins are broadcast, filters and column pruning reach
the Parquet scan, drop versions are pushed down, no Python runs per row, and
serving reads only the needed month partitions."""

import os

import pytest
from pyspark.sql import Row

from tripcube import jobs
from tripcube.operators import cubes
from tripcube.operators.joins import ZoneRoles
from tripcube.plans import audits, refresh, rollup
from tripcube.plans.serving import Answers
from tripcube.sources.trips import rows_of_versions, tag_source
from tripcube.sources.warehouse import Warehouse
from tripcube.sources.zones import scan_zones

from .builders import FILE, trip, trips_df, zones_df
from .compare import plan_of


@pytest.fixture(scope="module")
def data_dir(test_data_root):
    return os.path.join(test_data_root, "sf0.001")


def test_surge_rows_prune_push_and_broadcast(spark, data_dir):
    src = jobs.Inputs(spark, data_dir)
    plan = plan_of(cubes.fare_rows(src.current_trips(), src.roles))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "GreaterThan(trip_miles,0.0)" in plan
    assert "IsNotNull(base_passenger_fare)" in plan
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line and "trip_miles" in line)
    assert "(source_file," in pushed and "(published_at," in pushed  # current versions only
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "trip_miles" in line]
    assert scan and "tips" not in scan[0] and "wav_match_flag" not in scan[0]


def test_any_number_of_versions_is_pushed_into_the_scan(spark, scratch):
    records = trips_df(spark, [trip(etag=etag) for etag in ('"1"', "it's", "back\\slash", '"2"', None)])
    records.write.parquet(f"{scratch}/trips")
    stored = spark.read.schema(records.schema).parquet(f"{scratch}/trips")
    wanted = [Row(source_file=FILE.format("2024-12"), source_etag=e) for e in ("it's", "back\\slash", None)]
    others = [Row(source_file=f"other-{i}", source_etag='"2"') for i in range(1000)]
    for rows in (wanted, wanted + others):
        found = rows_of_versions(stored, rows, ["source_file", "source_etag"])
        assert sorted(str(r["source_etag"]) for r in found.collect()) == ["None", "back\\slash", "it's"]
        plan = plan_of(found)
        assert "In(source_etag," in plan and "Join" not in plan


@pytest.mark.parametrize("name", ["surge_cube", "wait_distribution", "shared_cube", "pay_cube",
                                  "driver_pay_share", "worst_wait_zones", "rush_hour_shift",
                                  "profile_drop_quality", "pay_share_over_replay"])
def test_no_python_evaluation(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_whole_trips_are_counted_after_they_are_dealt_out(spark):
    rows = [trip(tips=tips) for tips in (0.0, -0.0, 1.0, 1.0, 1.0, None, None)]
    profile = audits.profile_drop_quality(trips_df(spark, rows).repartition(5), scan_zones(zones_df(spark)))
    assert [(r["rows"], r["repeated_rows"]) for r in profile.collect()] == [(7, 4)]
    assert "REPARTITION_BY_COL" in plan_of(profile)


def test_rollup_repeats_no_value_per_level(spark):
    rows = [trip(base_passenger_fare=fare, PULocationID=zone) for fare, zone in ((1.0, 1), (2.0, 2), (6.0, 3), (9.0, 4))]
    table = rollup.dashboard_rollup(tag_source(trips_df(spark, rows)), ZoneRoles(scan_zones(zones_df(spark))))
    medians = {(r["level"], r["pickup_zone"] or r["pickup_borough"]): r["median_dollars_per_mile"] for r in table.collect()}
    assert medians == {("month", None): 4.0, ("borough", "Northside"): 1.0, ("borough", "Southside"): 4.0, ("borough", "N/A"): 9.0,
                       ("zone", "Harbor Point"): 1.0, ("zone", "Mill Yard"): 4.0, ("zone", "Outer Field"): 9.0}
    assert "Generate" not in plan_of(table)


def test_serving_prunes_month_partitions(spark, data_dir, scratch):
    src = jobs.Inputs(spark, data_dir)
    wh = Warehouse(spark, scratch)
    refresh.rebuild_all(wh, src.bucket_listings, src.trip_records, src.roles)
    answers = Answers(wh, cache=False)
    plan = plan_of(answers.surge_hotspots())
    assert "PartitionFilters" in plan and "month" in plan
    assert "TakeOrderedAndProject" in plan
    assert "trip_records" not in plan


def test_cached_serving_plans_no_shuffle(spark, data_dir, scratch):
    src = jobs.Inputs(spark, data_dir)
    wh = Warehouse(spark, scratch)
    refresh.rebuild_all(wh, src.bucket_listings, src.trip_records, src.roles)
    answers = Answers(wh)
    for name in ("surge_hotspots", "shared_match_rate", "driver_pay_share", "rush_hour_shift",
                 "worst_wait_zones"):
        plan = plan_of(getattr(answers, name)())
        assert "Exchange" not in plan, name
        assert "InMemoryTableScan" in plan, name
