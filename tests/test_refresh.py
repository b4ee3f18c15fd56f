"""Refresh properties: incremental equals a full rebuild in any arrival
order, an unchanged listing writes nothing, a correction replaces one month
only, an emptied month is cleared, and a bad drop stays pending."""

import datetime as dt
import glob

import pytest

from pyspark.sql import functions as F

from .compare import plan_of, same_rows
from tripcube.operators import cubes
from tripcube.operators.joins import ZoneRoles
from tripcube.plans import refresh
from tripcube.sources import warehouse
from tripcube.sources.warehouse import Warehouse
from tripcube.sources.zones import scan_zones

from .builders import FILE, trip, trips_df, zones_df

T0 = dt.datetime(2025, 1, 1)


def listing(snapshot, objects):
    return [(snapshot, T0 + dt.timedelta(hours=snapshot), key, etag, 100, T0)
            for key, etag in objects]


def month_rows(month, etag, fare=10.0, shared="Y", n=3):
    day = dt.datetime(int(month[:4]), int(month[5:]), 3, 8, 0)
    return [trip(month=month, etag=etag, pickup=day + dt.timedelta(minutes=i),
                 base_passenger_fare=fare + i, shared_request_flag=shared) for i in range(n)]


def cube_rows(wh, name):
    cols = [c for c in wh.cube(name).columns if c != "sketch"]
    return [tuple(r) for r in wh.cube(name).select(*cols).collect()]


def setup(spark, rows):
    records = trips_df(spark, rows)
    return records, ZoneRoles(scan_zones(zones_df(spark)))


def listings_df(spark, rows):
    from tripcube import schemas
    return spark.createDataFrame(rows, schemas.BUCKET_LISTINGS)


def test_incremental_equals_rebuild_in_any_order(spark, scratch):
    rows = month_rows("2024-09", '"a"') + month_rows("2024-10", '"b"') + month_rows(
        "2024-10", '"c"', fare=20.0, shared="N")
    records, roles = setup(spark, rows)
    sep, octb, octc = (FILE.format("2024-09"), '"a"'), (FILE.format("2024-10"), '"b"'), (
        FILE.format("2024-10"), '"c"')
    final = listings_df(spark, listing(3, [sep, octc]))

    full = Warehouse(spark, f"{scratch}/full")
    refresh.rebuild_all(full, final, records, roles)

    for order, name in (([[octb], [sep, octb], [sep, octc]], "fwd"),
                        ([[sep, octc]], "once"), ([[octc], [sep, octc]], "rev")):
        inc = Warehouse(spark, f"{scratch}/{name}")
        for i, objects in enumerate(order):
            refresh.refresh_cycle(inc, listings_df(spark, listing(i, objects)), records, roles)
        for cube in refresh.CUBE_BUILDERS:
            ok, why = same_rows(cube_rows(inc, cube), cube_rows(full, cube))
            assert ok, (name, cube, why)
        ok, why = same_rows(cube_rows(inc, "pay_cube"), cube_rows(full, "pay_cube"))
        assert ok
        assert sorted((r.filename, r.etag) for r in inc.ledger().collect()) == sorted(
            (r.filename, r.etag) for r in full.ledger().collect())
    # The corrected month holds no shared requests any more: its rows are gone.
    assert {r.month for r in full.cube("shared_cube").collect()} == {"2024-09"}


def test_unchanged_listing_writes_nothing(spark, scratch):
    records, roles = setup(spark, month_rows("2024-09", '"a"'))
    wh = Warehouse(spark, scratch)
    objs = [(FILE.format("2024-09"), '"a"')]
    assert refresh.refresh_cycle(wh, listings_df(spark, listing(1, objs)), records, roles)
    run = wh.ledger_run()
    assert refresh.refresh_cycle(wh, listings_df(spark, listing(2, objs)), records, roles) == []
    assert wh.ledger_run() == run


def test_correction_touches_only_its_month(spark, scratch):
    rows = month_rows("2024-09", '"a"') + month_rows("2024-12", '"d"') + month_rows(
        "2024-12", '"e"', fare=50.0)
    records, roles = setup(spark, rows)
    wh = Warehouse(spark, scratch)
    sep, dec = (FILE.format("2024-09"), '"a"'), (FILE.format("2024-12"), '"d"')
    refresh.refresh_cycle(wh, listings_df(spark, listing(1, [sep, dec])), records, roles)
    before = {r.month: r for r in wh.cube("pay_cube").collect()}
    done = refresh.refresh_cycle(
        wh, listings_df(spark, listing(2, [sep, (FILE.format("2024-12"), '"e"')])), records, roles)
    assert done == [(FILE.format("2024-12"), '"e"')]
    after = {r.month: r for r in wh.cube("pay_cube").collect()}
    assert after["2024-09"] == before["2024-09"]
    assert after["2024-12"].total_gross_fare != before["2024-12"].total_gross_fare
    counts = {r.month: r.trip_count for r in wh.cube("surge_cube").collect()}
    assert counts == {"2024-09": 3, "2024-12": 3}


def test_bad_drop_stays_pending(spark, scratch):
    records, roles = setup(spark, month_rows("2024-09", '"a"'))
    wh = Warehouse(spark, scratch)
    good = (FILE.format("2024-09"), '"a"')
    bad = ("fhvhv_tripdata_2024-13.parquet", '"x"')  # a month that cannot exist

    calls = {"n": 0}
    original = refresh.rebuild_months

    def failing(warehouse, recs, rls, versions, months):
        calls["n"] += 1
        if "2024-13" in months:
            raise RuntimeError("unreadable drop (made up for the test)")
        return original(warehouse, recs, rls, versions, months)

    refresh.rebuild_months = failing
    try:
        done = refresh.refresh_cycle(wh, listings_df(spark, listing(1, [good, bad])), records, roles)
    finally:
        refresh.rebuild_months = original
    assert done == [good]
    pending = refresh.detect_changes(
        refresh.list_drops(listings_df(spark, listing(2, [good, bad]))), wh.ledger()).collect()
    assert [(r.filename, r.reason) for r in pending] == [(bad[0], "new")]


def test_two_drops_of_one_month_survive_a_retry(spark, scratch, monkeypatch):
    second = "fhvhv_tripdata_2024-09_more.parquet"
    rows = month_rows("2024-09", '"a"') + [
        r | {"source_file": second} for r in month_rows("2024-09", '"b"', n=5)]
    records, roles = setup(spark, rows)
    wh = Warehouse(spark, scratch)
    drops = [(FILE.format("2024-09"), '"a"'), (second, '"b"')]
    original, calls = refresh.rebuild_months, []

    def first_fails(*args):
        calls.append(args)
        if len(calls) == 1:
            raise RuntimeError("storage is away for a moment (made up for the test)")
        return original(*args)

    monkeypatch.setattr(refresh, "rebuild_months", first_fails)
    pending = spark.createDataFrame(drops, "filename string, etag string")
    assert refresh.apply_pending(wh, records, roles, pending) == drops
    assert {r.filename for r in wh.cube("pay_cube").collect()} == {name for name, _ in drops}


def test_failures_are_raised_and_leave_the_lookup_unrecorded(spark, scratch, monkeypatch):
    records, roles = setup(spark, month_rows("2024-09", '"a"') + month_rows("2024-10", '"b"'))
    wh = Warehouse(spark, scratch)
    lookup = spark.createDataFrame([("taxi_zone_lookup.csv", '"z"')], "filename string, etag string")
    pending = spark.createDataFrame([(FILE.format(m), e) for m, e in (("2024-09", '"a"'), ("2024-10", '"b"'))],
                                    "filename string, etag string")
    original, broken = refresh.rebuild_months, {"2024-09", "2024-10"}

    def failing(warehouse, recs, rls, versions, months):
        if broken & set(months):
            raise RuntimeError("unreadable drop (made up for the test)")
        return original(warehouse, recs, rls, versions, months)

    monkeypatch.setattr(refresh, "rebuild_months", failing)
    with pytest.raises(refresh.RefreshError):
        refresh.apply_pending(wh, records, roles, pending)
    broken.remove("2024-09")
    with pytest.raises(refresh.RefreshError):
        refresh.apply_pending(wh, records, roles, pending, lookup, all_or_error=True)
    assert [r.filename for r in wh.ledger().collect()] == [FILE.format("2024-09")]


def test_upsert_keeps_unlisted_and_is_idempotent(spark):
    from tripcube import schemas
    ledger = spark.createDataFrame(
        [("old.parquet", '"1"', T0), ("same.parquet", '"2"', T0)], schemas.LEDGER)
    batch = spark.createDataFrame([("same.parquet", '"3"'), ("new.parquet", '"4"')],
                                  "filename string, etag string")
    once = refresh.upsert_ledger(ledger, batch)
    twice = refresh.upsert_ledger(once, batch)
    for led in (once, twice):
        got = {r.filename: r for r in led.collect()}
        assert got["old.parquet"].etag == '"1"' and got["old.parquet"].processed_at == T0
        assert got["same.parquet"].etag == '"3"' and got["new.parquet"].etag == '"4"'
        assert all(r.processed_at is not None for r in got.values())


def test_lookup_change_marks_every_drop(spark):
    from tripcube import schemas
    objs = [("a_2024-09.parquet", '"1"'), ("taxi_zone_lookup.csv", '"z2"')]
    ledger = spark.createDataFrame([("a_2024-09.parquet", '"1"', T0),
                                    ("taxi_zone_lookup.csv", '"z1"', T0)], schemas.LEDGER)
    out = refresh.detect_changes_with_lookup(listings_df(spark, listing(1, objs)), ledger).collect()
    assert [(r.filename, r.reason) for r in out] == [("a_2024-09.parquet", "lookup")]
    same = ledger.withColumn("etag", F.when(F.col("etag") == '"z1"', '"z2"').otherwise(F.col("etag")))
    assert refresh.detect_changes_with_lookup(listings_df(spark, listing(1, objs)), same).count() == 0


def test_lookup_version_is_recorded_after_rebuild(spark, scratch):
    records, roles = setup(spark, month_rows("2024-09", '"a"'))
    wh = Warehouse(spark, scratch)
    drop = (FILE.format("2024-09"), '"a"')
    first = listings_df(spark, listing(1, [drop, ("taxi_zone_lookup.csv", '"z1"')]))
    assert refresh.refresh_cycle_with_lookup(wh, first, records, roles) == [drop]
    assert {r.filename: r.etag for r in wh.ledger().collect()}["taxi_zone_lookup.csv"] == '"z1"'
    assert refresh.refresh_cycle_with_lookup(wh, first, records, roles) == []
    second = listings_df(spark, listing(2, [drop, ("taxi_zone_lookup.csv", '"z2"')]))
    assert refresh.refresh_cycle_with_lookup(wh, second, records, roles) == [drop]
    assert {r.filename: r.etag for r in wh.ledger().collect()}["taxi_zone_lookup.csv"] == '"z2"'


def test_readers_keep_the_old_tables_until_the_ledger_is_written(spark, scratch, monkeypatch):
    records, roles = setup(spark, month_rows("2024-09", '"a"') + month_rows("2024-09", '"b"', fare=90.0, n=5))
    wh = Warehouse(spark, scratch)
    old, new = ([(FILE.format("2024-09"), etag)] for etag in ('"a"', '"b"'))
    refresh.refresh_cycle(wh, listings_df(spark, listing(1, old)), records, roles)
    before = {name: cube_rows(wh, name) for name in refresh.CUBE_BUILDERS}
    hotspots = wh.wait_hotspots().collect()

    def full_disk(*args):
        raise OSError("no space left (made up for the test)")

    with monkeypatch.context() as broken:  # all cubes are written, the small table is not
        broken.setattr(Warehouse, "write_table", full_disk)
        with pytest.raises(OSError):
            refresh.refresh_cycle(Warehouse(spark, scratch), listings_df(spark, listing(2, new)), records, roles)
    for reader in (wh, Warehouse(spark, scratch)):
        assert {name: cube_rows(reader, name) for name in before} == before
        assert reader.wait_hotspots().collect() == hotspots
    assert refresh.refresh_cycle(wh, listings_df(spark, listing(2, new)), records, roles) == new
    assert sum(r.trip_count for r in wh.cube("surge_cube").collect()) == 5
    assert wh.wait_hotspots().collect() != hotspots


def test_a_drop_without_a_month_in_its_name_enters_the_cubes(spark, scratch):
    name = "fhvhv_tripdata_latest.parquet"
    rows = [r | {"source_file": name} for r in month_rows("2024-09", '"x"')]
    records, roles = setup(spark, rows + month_rows("2024-09", '"a"'))
    wh = Warehouse(spark, scratch)
    drops = [(FILE.format("2024-09"), '"a"'), (name, '"x"')]
    refresh.refresh_cycle(wh, listings_df(spark, listing(1, drops)), records, roles)
    assert {r.month: r.trip_count for r in wh.cube("surge_cube").collect()} == {"2024-09": 3, None: 3}


def test_trips_pass_one_by_one_into_their_measures(spark, scratch, monkeypatch):
    records, roles = setup(spark, month_rows("2024-09", '"a"') + month_rows("2024-10", '"b"'))
    wh, written = Warehouse(spark, scratch), {}
    write = Warehouse.write_cube
    monkeypatch.setattr(Warehouse, "write_cube", lambda self, name, rows, *args: (
        written.update({name: rows}), write(self, name, rows, *args))[1])
    drops = [(FILE.format("2024-09"), '"a"'), (FILE.format("2024-10"), '"b"')]
    refresh.refresh_cycle(wh, listings_df(spark, listing(1, drops)), records, roles)
    first = next(iter(written))
    plan = plan_of(written[first])
    assert not any(step in plan for step in ("Aggregate", "Exchange", "Sort", "Generate"))
    # Nor are they sorted to be written: there are no folders by month.
    assert not glob.glob(f"{scratch}/cubes/{first}/write=*/month=*")
    assert {r.month: r.trip_count for r in wh.cube("surge_cube").collect()} == {"2024-09": 3, "2024-10": 3}


def test_pickups_are_dealt_out_once_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    records, roles = setup(spark, month_rows("2024-09", '"a"', n=24) + month_rows("2024-10", '"b"', n=16))
    wh, plans, tasks = Warehouse(spark, scratch), {}, {}
    write = Warehouse.write_cube

    def watched(self, name, rows, *args):
        plans[name], tasks[name] = rows._jdf.queryExecution().executedPlan().toString(), rows.rdd.getNumPartitions()
        return write(self, name, rows, *args)

    monkeypatch.setattr(Warehouse, "write_cube", watched)
    monkeypatch.setattr(warehouse, "TASK_ROWS", 10)
    drops = [(FILE.format("2024-09"), '"a"'), (FILE.format("2024-10"), '"b"')]
    refresh.refresh_cycle(wh, listings_df(spark, listing(1, drops)), records, roles)
    for name in ("surge_cube", "surge_sketch", "daily_fare_histogram", "wait_distribution", "daily_wait_histogram",
                 "daily_wait_sketch"):
        assert "Exchange hashpartitioning" not in plans[name], name
        # Both months are in the one place and hour that the trips have.
        assert tasks[name] > 1, name
    assert {r.month: (r.trip_count, r.median_dollars_per_mile) for r in wh.cube("surge_cube").collect()} == {
        "2024-09": (24, 21.5), "2024-10": (16, 17.5)}


def test_fares_are_sorted_once_for_all_cubes(spark):
    rows = spark.range(400).selectExpr(
        "if(id < 200, '2024-09', '2024-10') month", "cast(id % 3 as string) pickup_zone", "cast(id % 2 as int) hour_of_day",
        "cast(1 + id % 7 as int) day_of_week", "if(id % 10 = 0, NULL, cast(id * 37 % 101 as double)) dpm", "1L n")
    dealt = warehouse.in_hour_order(rows, 4 * warehouse.TASK_ROWS, "day_of_week", "dpm")
    medians = cubes.surge_medians_in_place(dealt.where("dpm IS NOT NULL"))
    plan = medians._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert "Window" in plan and "Sort" not in plan and "Exchange" not in plan
    usual = cubes.surge_medians(rows)
    assert same_rows([tuple(r) for r in medians.collect()], [tuple(r) for r in usual.collect()])[0]
    dealt.unpersist()


def test_one_hour_lies_in_few_files(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.range(24000).selectExpr(
        "'2024-09' month", "date'2024-09-01' pickup_date", "cast(id % 7 as string) pickup_zone",
        "cast(id % 24 as int) hour_of_day", "cast(id as double) wait_seconds", "1L n")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = wh.written_cube("daily_wait_histogram", wh.write_cube("daily_wait_histogram", rows))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    files = written.groupBy(F.col("_metadata.file_path")).agg(F.count_if(F.col("hour_of_day") == 8).alias("hits"))
    hits = [r["hits"] for r in files.collect()]
    assert len(hits) > 2 and sum(h > 0 for h in hits) <= 2
