"""Digests tell versions with other trips apart and no others, and let a refresh
notice a rewritten file that kept its size and time."""

import datetime as dt
import os

import pytest

from tripcube import jobs
from tripcube.operators.joins import ZoneRoles
from tripcube.plans import refresh
from tripcube.plans.fleet import demand_forecast, peak_trips_under_way, sharing_potential, zone_car_balance
from tripcube.sources.trips import tag_source
from tripcube.sources.warehouse import Warehouse
from tripcube.sources.zones import scan_zones

from .builders import FILE, trip, trips_df, write_tables, zones_df

DAY = dt.datetime(2024, 12, 2)


def test_fleet_questions_by_hand(spark):
    at = lambda hour, minute=0, day=0: DAY + dt.timedelta(days=day, hours=hour, minutes=minute)
    rides = [(1, 2, at(8), at(8, 30)), (1, 2, at(8, 4), at(8, 30)), (1, 2, at(8, 10), at(9)), (2, 1, at(8, 30), at(9)),
             (1, 99, at(23), at(1, day=3)), (1, 2, None, at(7))]
    rows = [trip(PULocationID=a, DOLocationID=b, pickup_datetime=s, dropoff_datetime=e, dispatching_base_num=str(i))
            for i, (a, b, s, e) in enumerate(rides)]
    trips, roles = tag_source(trips_df(spark, rows)), ZoneRoles(scan_zones(zones_df(spark)))
    cars = {(r["day"].day, r["zone"]): tuple(r)[2:] for r in zone_car_balance(trips, roles).collect()}
    # Mill Yard gets a car at 7:00 and two at 8:30, when another leaves.
    assert cars == {(2, "Harbor Point"): (4, 1, 3, 0), (2, "Mill Yard"): (1, 4, 0, 3)}
    peaks = {r["day"].day: (r["peak_trips"], r["peak_from"]) for r in peak_trips_under_way(trips).collect()}
    assert peaks == {2: (3, at(8, 10)), 3: (1, at(0, day=1)), 4: (1, at(0, day=2)), 5: (1, at(0, day=3))}
    shares = {(r["pickup_zone"], r["dropoff_zone"]): tuple(r)[3:] for r in sharing_potential(trips, roles).collect()}
    assert shares == {("Harbor Point", "Mill Yard"): (3, 2), ("Mill Yard", "Harbor Point"): (1, 0)}


def test_forecast_covers_every_hour_and_knows_only_earlier_months(spark):
    past = [trip(month="2024-11", pickup=dt.datetime(2024, 11, day, 8)) for day in (4, 11, 18, 25) for _ in range(5)]
    ahead = [trip(month="2024-12", pickup=dt.datetime(2024, 12, 2, 8))]
    roles = ZoneRoles(scan_zones(zones_df(spark)))
    told = []
    for rows in (past + ahead, past + ahead * 9):
        found = demand_forecast(tag_source(trips_df(spark, rows)), roles, ["2024-11", "2024-12"]).collect()
        assert len(found) == 4 * 31 * 24  # zone names, one of them NULL
        assert sum(r["trips"] for r in found) == len(rows) - len(past)
        told.append({tuple(r)[:3]: r["expected_trips"] for r in found})
    assert told[0] == told[1] and min(told[0].values()) >= 0
    mondays = [v for (zone, day, hour), v in told[0].items() if zone == "Harbor Point" and day.weekday() == 0 and hour == 8]
    assert mondays == [pytest.approx(5, rel=0.1)] * 5
    assert demand_forecast(tag_source(trips_df(spark, ahead)), roles, ["2024-12"]).collect() == []


def test_answers_through_a_failed_refresh(spark, scratch):
    old = [trip(month="2024-11", etag='"1"', pickup=dt.datetime(2024, 11, 4, 8))]
    new = [trip(month="2024-12", etag='"2"', base_passenger_fare=70.0)]
    ledger = [(FILE.format("2024-11"), '"1"', DAY)]
    listed = [(5, DAY, FILE.format(m), e, 1, DAY) for m, e in (("2024-11", '"1"'), ("2024-12", '"2"'))]
    folder = write_tables(spark, f"{scratch}/data", old + new, listings=listed, ledger=ledger)
    found = jobs.answers_through_failed_refresh(spark, folder, f"{scratch}/wh").where("question = 'surge_hotspots'").collect()
    assert {(r["stage"], r["median_dollars_per_mile"]) for r in found} == {("failed", 10.0), ("finished", 70.0)}
