"""Streams: rows split across files and arriving over two runs (a restart
in between) give the batch answer, superseded versions drop out even when
they arrive last, and listing streams resume after the last snapshot."""

import datetime as dt
from pathlib import Path

import pytest

from tripcube import jobs, schemas
from .compare import same_rows
from tripcube.operators import cubes
from tripcube.operators.joins import ZoneRoles
from tripcube.plans import refresh
from tripcube.sources.trips import current_versions, tag_source
from tripcube.sources.warehouse import Warehouse
from tripcube.sources.zones import scan_zones
from tripcube.streaming import listings as listing_streams
from tripcube.streaming import trips as trip_streams
from tripcube.streaming.sources import listing_stream, trip_stream

from .builders import FILE, trip, trips_df, write_tables, zones_df

T0 = dt.datetime(2025, 1, 1)


def rows_for(month, etag, published, fare, n=4):
    day = dt.datetime(int(month[:4]), int(month[5:]), 3, 8)
    return [trip(month=month, etag=etag, published=published, base_passenger_fare=fare + i,
                 pickup=day + dt.timedelta(minutes=i), shared_request_flag="Y",
                 request_datetime=day, shared_match_flag="Y" if i % 2 else "N")
            for i in range(n)]


def drop_file(spark, folder, name, rows):
    trips_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_trip_streams_survive_restart_and_skip_superseded(spark, scratch):
    old = rows_for("2024-10", '"old"', dt.datetime(2024, 11, 1), 10.0)
    new = rows_for("2024-10", '"new"', dt.datetime(2025, 1, 2), 30.0)
    sep = rows_for("2024-09", '"s"', dt.datetime(2024, 10, 1), 5.0)
    inbox = f"{scratch}/inbox"
    roles = ZoneRoles(scan_zones(zones_df(spark)))
    expected_rows = sep + new + old
    batch = tag_source(current_versions(trips_df(spark, expected_rows)))
    expect_pay = [tuple(r) for r in cubes.pay_cube(batch).collect()]
    expect_shared = [tuple(r) for r in cubes.shared_cube(batch, roles).collect()]
    expect_wait = [tuple(r) for r in cubes.daily_wait_histogram(batch, roles).collect()]

    # First run sees part of the rows, the current version of October first.
    drop_file(spark, inbox, "part-1", sep[:2] + new)
    for run in (1, 2):
        if run == 2:  # the rest arrives, including the superseded version last
            drop_file(spark, inbox, "part-2", sep[2:])
            drop_file(spark, inbox, "part-3", old)
        pay = trip_streams.run_streaming_pay_cube(trip_stream(spark, inbox), f"{scratch}/pay")
        shared = trip_streams.run_streaming_shared_cube(trip_stream(spark, inbox), roles,
                                                         f"{scratch}/shared")
        wait = trip_streams.run_streaming_daily_wait_histogram(trip_stream(spark, inbox), roles,
                                                                f"{scratch}/wait", compact_every=2)
    assert same_rows([tuple(r) for r in pay.collect()], expect_pay)[0]
    assert same_rows([tuple(r) for r in shared.collect()], expect_shared)[0]
    assert same_rows([tuple(r) for r in wait.collect()], expect_wait)[0]


def listing_rows(snapshot, objects):
    return [(snapshot, T0 + dt.timedelta(hours=snapshot), k, e, 10, T0) for k, e in objects]


def write_listing(spark, folder, snapshot, objects):
    spark.createDataFrame(listing_rows(snapshot, objects), schemas.BUCKET_LISTINGS).coalesce(
        1).write.mode("overwrite").parquet(f"{folder}/snap-{snapshot:05d}")


def test_listing_events_resume_after_restart(spark, scratch):
    inbox = f"{scratch}/listings"
    a, b = ("a_2024-09.parquet", '"1"'), ("b_2024-10.parquet", '"2"')
    b2, lk = ("b_2024-10.parquet", '"3"'), ("taxi_zone_lookup.csv", '"z"')
    write_listing(spark, inbox, 1, [a, lk])
    write_listing(spark, inbox, 2, [a, b, lk])
    first = listing_streams.run_listing_change_events(listing_stream(spark, inbox), f"{scratch}/ev")
    assert first.count() == 3
    write_listing(spark, inbox, 3, [b2, lk])
    write_listing(spark, inbox, 4, [b2, lk])
    events = listing_streams.run_listing_change_events(listing_stream(spark, inbox), f"{scratch}/ev")
    got = sorted((r.snapshot_id, r.object_key, r.etag, r.event) for r in events.collect())
    assert got == [(1, a[0], a[1], "added"), (1, lk[0], lk[1], "added"),
                   (2, b[0], b[1], "added"), (3, a[0], a[1], "removed"),
                   (3, b2[0], b2[1], "changed")]


def test_streaming_refresh_resumes_and_matches_rebuild(spark, scratch):
    sep = rows_for("2024-09", '"s"', dt.datetime(2024, 10, 1), 5.0)
    old = rows_for("2024-10", '"old"', dt.datetime(2024, 11, 1), 10.0)
    new = rows_for("2024-10", '"new"', dt.datetime(2025, 1, 2), 30.0)
    records = trips_df(spark, sep + old + new)
    roles = ZoneRoles(scan_zones(zones_df(spark)))
    inbox = f"{scratch}/listings"
    s, o, n = (FILE.format("2024-09"), '"s"'), (FILE.format("2024-10"), '"old"'), (
        FILE.format("2024-10"), '"new"')
    wh = Warehouse(spark, f"{scratch}/wh")
    write_listing(spark, inbox, 1, [s])
    write_listing(spark, inbox, 2, [s, o])
    listing_streams.run_streaming_refresh(listing_stream(spark, inbox), wh, records, roles,
                                          f"{scratch}/ckpt")
    run = wh.ledger_run()
    # Restart: nothing new arrives, nothing is written.
    listing_streams.run_streaming_refresh(listing_stream(spark, inbox), wh, records, roles,
                                          f"{scratch}/ckpt")
    assert wh.ledger_run() == run
    # A correction arrives after the restart.
    write_listing(spark, inbox, 3, [s, n])
    ledger = listing_streams.run_streaming_refresh(listing_stream(spark, inbox), wh, records,
                                                   roles, f"{scratch}/ckpt")
    assert sorted((r.filename, r.etag) for r in ledger.collect()) == sorted([s, n])
    full = Warehouse(spark, f"{scratch}/full")
    final = spark.createDataFrame(listing_rows(3, [s, n]), schemas.BUCKET_LISTINGS)
    refresh.rebuild_all(full, final, records, roles)
    for cube in ("surge_cube", "pay_cube", "shared_cube", "rush_cube", "daily_wait_histogram"):
        assert same_rows([tuple(r) for r in wh.cube(cube).collect()],
                         [tuple(r) for r in full.cube(cube).collect()])[0], cube


def test_long_running_refresh_picks_up_a_new_snapshot(spark, scratch):
    sep = rows_for("2024-09", '"s"', dt.datetime(2024, 10, 1), 5.0)
    records = trips_df(spark, sep)
    roles = ZoneRoles(scan_zones(zones_df(spark)))
    inbox = f"{scratch}/listings"
    write_listing(spark, inbox, 1, [("x_2024-08.parquet", '"x"')])
    wh = Warehouse(spark, f"{scratch}/wh")
    query = listing_streams.start_streaming_refresh(listing_stream(spark, inbox), wh, records,
                                                    roles, f"{scratch}/ckpt", every="1 second")
    try:
        query.processAllAvailable()
        write_listing(spark, inbox, 2, [(FILE.format("2024-09"), '"s"')])
        query.processAllAvailable()
    finally:
        query.stop()
    assert {r.filename for r in wh.ledger().collect()} == {"x_2024-08.parquet",
                                                          FILE.format("2024-09")}
    assert wh.cube("pay_cube").count() == 1


def test_correction_without_shared_requests_removes_the_old_version(spark, scratch):
    old = rows_for("2024-10", '"old"', dt.datetime(2024, 11, 1), 10.0)
    new = [r | {"shared_request_flag": "N", "request_datetime": None}
           for r in rows_for("2024-10", '"new"', dt.datetime(2025, 1, 2), 30.0)]
    sep = rows_for("2024-09", '"s"', dt.datetime(2024, 10, 1), 5.0)
    # Tables written by Spark are folders of part files.
    folder = write_tables(spark, scratch, old + new + sep)
    for streamed, batch in ((jobs.streaming_shared_cube, jobs.shared_cube),
                            (jobs.streaming_pay_cube, jobs.pay_cube),
                            (jobs.streaming_daily_wait_histogram, jobs.daily_wait_histogram)):
        expected = [tuple(r) for r in batch(spark, folder).collect()]
        assert expected and same_rows([tuple(r) for r in streamed(spark, folder).collect()], expected)[0]


def test_snapshots_split_over_files_or_late_give_the_same_events(spark, scratch):
    inbox, out = f"{scratch}/listings", f"{scratch}/ev"
    a, b, b2 = ("a.parquet", '"1"'), ("b.parquet", '"2"'), ("b.parquet", '"3"')
    for name, snapshot, objects in (("p1", 1, [a]), ("p2", 3, [a, b2]), ("p3", 1, [b]), ("p4", 2, [a, b])):
        spark.createDataFrame(listing_rows(snapshot, objects), schemas.BUCKET_LISTINGS).coalesce(
            1).write.parquet(f"{inbox}/{name}")
        events = listing_streams.run_listing_change_events(listing_stream(spark, inbox), out)
    assert sorted((r.snapshot_id, r.object_key, r.etag, r.event) for r in events.collect()) == [
        (1, *a, "added"), (1, *b, "added"), (3, *b2, "changed")]


def test_a_late_older_snapshot_does_not_bring_an_old_version_back(spark, scratch):
    records = trips_df(spark, rows_for("2024-10", '"old"', dt.datetime(2024, 11, 1), 10.0)
                       + rows_for("2024-10", '"new"', dt.datetime(2025, 1, 2), 30.0))
    roles = ZoneRoles(scan_zones(zones_df(spark)))
    inbox, wh = f"{scratch}/listings", Warehouse(spark, f"{scratch}/wh")
    for snapshot, etag in ((2, '"new"'), (1, '"old"')):
        write_listing(spark, inbox, snapshot, [(FILE.format("2024-10"), etag)])
        ledger = listing_streams.run_streaming_refresh(listing_stream(spark, inbox), wh, records, roles,
                                                       f"{scratch}/ckpt")
    assert [r.etag for r in ledger.collect()] == ['"new"']


@pytest.mark.parametrize("mode", ["dynamic", "static"])
def test_a_later_correction_empties_its_month(spark, scratch, mode):
    day = dt.datetime(2024, 10, 3, 8)
    old = [trip(month="2024-10", etag='"old"', published=day, shared_request_flag="Y", pickup=day) for _ in range(3)]
    new = [trip(month="2024-10", etag='"new"', published=day + dt.timedelta(days=60), pickup=day)]
    kept = [trip(month="2024-09", etag='"s"', published=day, shared_request_flag="Y", pickup=day)]
    roles = ZoneRoles(scan_zones(zones_df(spark)))
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        found = []
        for name, rows in (("part-1", old + kept), ("part-2", new)):
            drop_file(spark, f"{scratch}/inbox", name, rows)
            shared = trip_streams.run_streaming_shared_cube(trip_stream(spark, f"{scratch}/inbox"), roles, f"{scratch}/out")
            found.append({r["month"]: r["shared_requests"] for r in shared.collect()})
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert found == [{"2024-10": 3, "2024-09": 1}, {"2024-09": 1}]


def test_batches_leave_stored_counts_alone_and_totals_drop_old_versions(spark, scratch):
    day = dt.datetime(2024, 11, 1)
    old, new = rows_for("2024-10", '"old"', day, 10.0), rows_for("2024-10", '"new"', day + dt.timedelta(days=9), 30.0)
    inbox, counts = f"{scratch}/inbox", Path(scratch, "pay", "counts")
    stored = {}
    for i, rows in enumerate([old[:2], new[:1], old[2:], new[1:]]):
        drop_file(spark, inbox, f"part-{i}", rows)
        pay = trip_streams.run_streaming_pay_cube(trip_stream(spark, inbox), f"{scratch}/pay", compact_every=3)
        now = {p: p.stat().st_mtime_ns for p in counts.rglob("*.parquet")}
        assert stored.items() <= now.items()
        stored = now
    assert same_rows([tuple(r) for r in pay.collect()],
                     [tuple(r) for r in cubes.pay_cube(tag_source(trips_df(spark, new))).collect()])[0]
    totals = spark.read.parquet(str(counts / "totals"))
    assert [(r.source_etag, r.batch) for r in totals.collect()] == [('"new"', 2)]


def test_small_files_share_a_batch(spark, scratch):
    rows = rows_for("2024-10", '"a"', dt.datetime(2024, 11, 1), 10.0)
    folder = write_tables(spark, f"{scratch}/data")
    for i, row in enumerate(rows):
        drop_file(spark, f"{folder}/trip_records.parquet", f"part-{i}", [row])
    waits = jobs.streaming_daily_wait_histogram(spark, folder, f"{scratch}/state")
    assert sum(r["n"] for r in waits.collect()) == len(rows)
    assert len(list(Path(scratch, "state", "counts", "batches").glob("batch=*"))) == 1
