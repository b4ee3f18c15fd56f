"""Listing logic on hand-built snapshots: replayed cycles, version history
and change events for keys that disappear, return or flip back."""

import datetime as dt

from tripcube import schemas
from tripcube.plans import refresh
from tripcube.sources.listings import list_drops
from tripcube.streaming.listings import change_events

T0 = dt.datetime(2025, 1, 1)
A = "fhvhv_tripdata_2024-09.parquet"
LOOKUP = "taxi_zone_lookup.csv"


def listings(spark, snapshots):
    rows = [(sid, T0 + dt.timedelta(hours=sid), key, etag, 10, T0)
            for sid, objects in snapshots for key, etag in objects]
    return spark.createDataFrame(rows, schemas.BUCKET_LISTINGS)


SNAPSHOTS = [
    (1, [(A, '"1"'), (LOOKUP, '"z"')]),
    (2, [(LOOKUP, '"z"')]),               # the drop disappears
    (3, [(A, '"1"'), (LOOKUP, '"z"')]),   # and returns unchanged
    (4, [(A, '"2"'), (LOOKUP, '"z"')]),   # republished
    (5, [(A, '"1"'), (LOOKUP, '"z"')]),   # the old version comes back
]


def test_replay_ignores_a_return_with_the_same_version(spark):
    got = sorted((r.snapshot_id, r.etag, r.reason)
                 for r in refresh.replay_refresh_cycles(listings(spark, SNAPSHOTS)).collect())
    assert got == [(1, '"1"', "new"), (4, '"2"', "updated"), (5, '"1"', "updated")]


def test_version_history_flags(spark):
    got = {r.etag: r for r in refresh.file_version_history(listings(spark, SNAPSHOTS)).collect()
           if r.object_key == A}
    assert (got['"1"'].first_snapshot_id, got['"1"'].last_snapshot_id, got['"1"'].listings) == (1, 5, 3)
    assert got['"1"'].in_latest and not got['"1"'].superseded
    assert got['"2"'].superseded and not got['"2"'].in_latest


def test_change_events_between_consecutive_listings(spark):
    rows = listings(spark, SNAPSHOTS)
    got = sorted((r.snapshot_id, r.object_key, r.event)
                 for r in change_events(rows).collect())
    assert got == [(1, A, "added"), (1, LOOKUP, "added"), (2, A, "removed"), (3, A, "added"),
                   (4, A, "changed"), (5, A, "changed")]


def test_latest_drops_skip_the_lookup(spark):
    drops = list_drops(listings(spark, SNAPSHOTS)).collect()
    assert [(d.filename, d.month, d.etag) for d in drops] == [(A, "2024-09", '"1"')]
