"""Jobs: each reads the input tables of one data folder and returns a
DataFrame.  These are the entry points a scheduler or notebook calls with
``(spark, data_dir)``; parameters keep the documented defaults.

A data folder holds trip_records, zone_lookup, bucket_listings and
file_ledger as Parquet (see :mod:`tripcube.sources.tables`).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.functions.expressions import MONTH_PATTERN
from tripcube.operators import cubes
from tripcube.operators.filters import shared_requests as shared_requests_only
from tripcube.operators.joins import ZoneRoles, with_both_zones
from tripcube.plans import audits, fleet, questions, refresh, rollup, sketches, versions, windows
from tripcube.plans.serving import Answers, all_answers
from tripcube.session import shared_dir
from tripcube.sources import tables
from tripcube.sources import trips as trip_source
from tripcube.sources.listings import LOOKUP_KEY
from tripcube.sources.listings import list_drops as listed_drops
from tripcube.sources.trips import latest_versions, rows_of_versions, tag_source
from tripcube.sources.warehouse import Warehouse
from tripcube.sources.zones import current_lookup_lines, zones_from_lines
from tripcube.sources.zones import scan_zones as zone_columns
from tripcube.streaming import listings as listing_streams
from tripcube.streaming import trips as trip_streams
from tripcube.streaming.sources import listing_stream, trip_stream


def trip_month(filename: str) -> str | None:
    """The YYYY-MM in a drop name, computed in Python for a short list."""
    m = re.search(MONTH_PATTERN, filename)
    return m.group(0) if m else None


class Inputs:
    """The input tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._roles = None
        self._current = None

    @property
    def trip_records(self) -> DataFrame:
        return tables.trip_records(self.spark, self.data_dir)

    @property
    def zone_lookup(self) -> DataFrame:
        return tables.zone_lookup(self.spark, self.data_dir)

    @property
    def bucket_listings(self) -> DataFrame:
        return tables.bucket_listings(self.spark, self.data_dir)

    @property
    def file_ledger(self) -> DataFrame:
        return tables.file_ledger(self.spark, self.data_dir)

    @property
    def tracked_ledger(self) -> DataFrame:
        return tables.tracked_ledger(self.spark, self.data_dir)

    @property
    def lookup_lines(self) -> DataFrame:
        return tables.lookup_lines(self.spark, self.data_dir)

    @property
    def zones(self) -> DataFrame:
        return zone_columns(self.zone_lookup)

    @property
    def roles(self) -> ZoneRoles:
        if self._roles is None:
            self._roles = ZoneRoles(self.zones)
        return self._roles

    def current_version_rows(self) -> list:
        """(source_file, published_at) of each file's current version,
        fetched once: one row per drop file."""
        if self._current is None:
            self._current = latest_versions(self.trip_records).collect()
        return self._current

    def current_trips(self) -> DataFrame:
        """Each file's current version, tagged with filename and month."""
        return tag_source(rows_of_versions(self.trip_records, self.current_version_rows(),
                                           ["source_file", "published_at"]))

    def files_of_month(self, month: str | None) -> list[str]:
        """Current drop files named with ``month``."""
        return [r["source_file"] for r in self.current_version_rows()
                if trip_month(r["source_file"]) == month]

    def lookback_trips(self, trips: DataFrame, end: str | None, days: int) -> DataFrame:
        """``trips`` of the drops from the month ``days`` before the first of
        ``end`` up to ``end``, by file name, so that the scan skips the rest."""
        try:
            start = f"{dt.date.fromisoformat(f'{end}-01') - dt.timedelta(days=days):%Y-%m}"
        except ValueError:  # no month, or none of the calendar: no lookback either
            return trips.where(F.lit(False))
        files = [r["source_file"] for r in self.current_version_rows()
                 if start <= (trip_month(r["source_file"]) or "") <= end]
        return trips.where(F.col("filename").isin(*files))

    def file_months(self) -> list[str]:
        """Months named by the drop files, newest first (file metadata)."""
        names = [r["source_file"] for r in self.current_version_rows()]
        return sorted({m for m in map(trip_month, names) if m}, reverse=True)


# A month value no row carries: an empty window when no month qualifies.
NO_MONTH = "-"


def latest_month_with_rows(rows: DataFrame, months: list[str]) -> str | None:
    """The newest of ``months`` (newest first) in which ``rows`` has a row.
    Usually answered by the first check, which stops at the first row."""
    for month in months:
        if rows.where(F.col("month") == month).limit(1).count():
            return month
    return None


def months_with_rows(rows: DataFrame) -> list[str]:
    """Sorted months holding rows (one partially aggregated pass)."""
    return sorted(r[0] for r in rows.select("month").distinct().collect() if r[0] is not None)


# ------------------------------------------------------------ the questions
def surge_hotspots(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top-k fare-per-mile cells of the latest month (median per cell)."""
    src = Inputs(spark, data_dir)
    trips = src.current_trips()
    latest = latest_month_with_rows(cubes.fare_rows(trips, src.roles), src.file_months())
    # Selecting the month's files by name lets the scan skip other drops.
    month_trips = trips.where(F.col("filename").isin(*src.files_of_month(latest)))
    return questions.surge_hotspots(cubes.surge_cube(month_trips, src.roles), k=k,
                                    month=latest or NO_MONTH)


def worst_wait_zones(spark: SparkSession, data_dir: str, lookback_days: int = 30,
                     hour: int = 8, k: int = 25) -> DataFrame:
    """The k zones with the worst p90 wait at 8 AM over a month lookback."""
    src = Inputs(spark, data_dir)
    trips = src.current_trips()
    end = latest_month_with_rows(cubes.wait_rows(trips, src.roles), src.file_months())
    hist = cubes.wait_distribution(src.lookback_trips(trips, end, lookback_days), src.roles)
    return questions.worst_wait_zones(
        cubes.wait_hotspots(hist, lookback_days=lookback_days, hour=hour, k=k,
                            end_month=end or NO_MONTH)
    )


def shared_match_rate(spark: SparkSession, data_dir: str, lookback_days: int = 90,
                      min_requests: int = 500, k: int = 20) -> DataFrame:
    """Zone pairs with the highest shared-ride match rate over a lookback."""
    src = Inputs(spark, data_dir)
    trips = src.current_trips()
    requests = with_both_zones(shared_requests_only(trips), src.roles)
    end = latest_month_with_rows(requests, src.file_months())
    shared = cubes.shared_cube(src.lookback_trips(trips, end, lookback_days), src.roles)
    return questions.shared_match_rate(shared, lookback_days=lookback_days,
                                       min_requests=min_requests, k=k, end_month=end or NO_MONTH)


def driver_pay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross fare, driver pay and pay share per month and licensee."""
    src = Inputs(spark, data_dir)
    return questions.driver_pay_share(cubes.pay_cube(src.current_trips()))


def rush_hour_shift(spark: SparkSession, data_dir: str, min_size: int = 100,
                    k: int = 10) -> DataFrame:
    """Borough pairs whose rush-hour duration shifted most between halves."""
    src = Inputs(spark, data_dir)
    trips = src.current_trips()
    months = months_with_rows(cubes.rush_rows(trips, src.roles))
    monthly = cubes.rush_cube(trips, src.roles, by=("month",))
    split = months[len(months) // 2] if months else NO_MONTH
    return questions.rush_hour_shift(monthly, min_size=min_size, k=k, split=split)


# ------------------------------------------------------------------ cubes
def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write a cube partitioned by month into a fresh warehouse folder under
    the session's shared checkpoint root, and return it read back."""
    wh = Warehouse(spark, shared_dir(spark, name))
    return wh.written_cube(name, wh.write_cube(name, rows))


def fare_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fare-per-mile value per drop, location, hour and ISO weekday."""
    src = Inputs(spark, data_dir)
    cube = _stored(spark, "fare_distribution", cubes.fare_distribution(src.current_trips(), src.roles))
    return cube.drop("month")


def surge_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fare per mile and trip count per month and surge cell."""
    src = Inputs(spark, data_dir)
    return _stored(spark, "surge_cube", cubes.surge_cube(src.current_trips(), src.roles))


def wait_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact wait histogram per drop, pickup location and hour."""
    src = Inputs(spark, data_dir)
    return _stored(spark, "wait_distribution", cubes.wait_distribution(src.current_trips(), src.roles))


def wait_hotspots_cache(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    """The cached worst-wait zones with the window's month bounds."""
    src = Inputs(spark, data_dir)
    wh = Warehouse(spark, shared_dir(spark, "wait_hotspots"))
    trips = src.current_trips()
    end = latest_month_with_rows(cubes.wait_rows(trips, src.roles), src.file_months())
    hist = cubes.wait_distribution(src.lookback_trips(trips, end, lookback_days), src.roles)
    return wh.table("wait_hotspots", wh.write_table("wait_hotspots", cubes.wait_hotspots(
        hist, lookback_days=lookback_days, end_month=end or NO_MONTH)))


def wait_hotspots_from_daily_histogram(spark: SparkSession, data_dir: str, as_of=windows.DEFAULT_AS_OF,
                                       days: int = 30, hour: int = 8, k: int = 25) -> DataFrame:
    """The worst-wait cache over trailing pickup days of a clock reading,
    pooled from the stored daily wait histogram."""
    src = Inputs(spark, data_dir)
    wh = Warehouse(spark, shared_dir(spark, "recent-waits"))
    write = wh.write_cube("daily_wait_histogram", cubes.daily_wait_histogram(src.current_trips(), src.roles))
    return wh.table("recent_wait_hotspots", wh.write_table("recent_wait_hotspots", windows.wait_hotspots_from_histogram(
        wh.written_cube("daily_wait_histogram", write), as_of, days, hour, k)))


def shared_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared requests and matches per drop and zone-name pair."""
    src = Inputs(spark, data_dir)
    return _stored(spark, "shared_cube", cubes.shared_cube(src.current_trips(), src.roles))


def pay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross fare and driver pay per drop and licensee."""
    src = Inputs(spark, data_dir)
    return _stored(spark, "pay_cube", cubes.pay_cube(src.current_trips()))


def rush_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median rush-hour duration per drop and borough pair."""
    src = Inputs(spark, data_dir)
    return _stored(spark, "rush_cube", cubes.rush_cube(src.current_trips(), src.roles))


def daily_fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fare-per-mile histogram per pickup date, zone name and hour."""
    src = Inputs(spark, data_dir)
    return _stored(spark, "daily_fare_histogram",
                   cubes.daily_fare_histogram(src.current_trips(), src.roles))


def daily_wait_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact wait histogram per pickup date, zone name and hour."""
    src = Inputs(spark, data_dir)
    return _stored(spark, "daily_wait_histogram",
                   cubes.daily_wait_histogram(src.current_trips(), src.roles))


def daily_shared_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, requested matches and all matches per pickup date and pair."""
    src = Inputs(spark, data_dir)
    return _stored(spark, "daily_shared_cube", cubes.daily_shared_cube(src.current_trips(), src.roles))


def daily_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rush-hour duration histogram per pickup date and borough pair."""
    src = Inputs(spark, data_dir)
    return _stored(spark, "daily_duration_histogram",
                   cubes.daily_duration_histogram(src.current_trips(), src.roles))


# ---------------------------------------------------------------- sources
def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current-version trip row, tagged with its file and month."""
    return trip_source.scan_trips(Inputs(spark, data_dir).trip_records)


def scan_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup under the names the cubes join on."""
    return Inputs(spark, data_dir).zones


def load_zone_lookup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup as its latest published file states it."""
    return zones_from_lines(current_lookup_lines(Inputs(spark, data_dir).lookup_lines))


def list_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drops in the latest bucket listing."""
    return listed_drops(Inputs(spark, data_dir).bucket_listings)


# --------------------------------------------------------------- refresh
def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops of the latest listing that are new or republished."""
    src = Inputs(spark, data_dir)
    return refresh.detect_changes(listed_drops(src.bucket_listings), src.file_ledger)


def detect_changes_with_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change detection that also rebuilds everything when the lookup changes."""
    src = Inputs(spark, data_dir)
    return refresh.detect_changes_with_lookup(src.bucket_listings, src.file_ledger)


def upsert_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after recording the latest listing's drops as processed."""
    src = Inputs(spark, data_dir)
    batch = listed_drops(src.bucket_listings).select("filename", "etag")
    return refresh.upsert_ledger(src.file_ledger, batch)


def _open_warehouse(src: Inputs, ledger: DataFrame, purpose: str, root: str | None) -> Warehouse:
    """The warehouse stored at ``root`` (by default in a folder of its own).
    One without a ledger is first brought to the state that ``ledger`` records."""
    wh = Warehouse(src.spark, root or shared_dir(src.spark, purpose))
    if wh.ledger_run() < 0:
        refresh.restore_from_ledger(wh, ledger, src.trip_records, src.roles)
    return wh


def ingest_pending_drops(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One refresh cycle over the stored warehouse, which at first holds what
    the ledger records; returns the ledger after the run."""
    src = Inputs(spark, data_dir)
    wh = _open_warehouse(src, src.file_ledger, "ingest", warehouse)
    refresh.refresh_cycle(wh, src.bucket_listings, src.trip_records, src.roles)
    return wh.ledger()


def rebuild_all_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cube built from scratch from the latest listing; the new ledger."""
    src = Inputs(spark, data_dir)
    wh = Warehouse(spark, shared_dir(spark, "rebuild"))
    refresh.rebuild_all(wh, src.bucket_listings, src.trip_records, src.roles)
    return wh.ledger()


def refresh_stored_warehouse(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One refresh cycle that also follows the zone lookup's version; returns
    what the warehouse then holds per month."""
    src = Inputs(spark, data_dir)
    wh = _open_warehouse(src, src.tracked_ledger, "refresh", warehouse)
    done = refresh.refresh_cycle_with_lookup(wh, src.bucket_listings, src.trip_records, src.roles)
    rebuilt = sorted({m for m in (trip_month(name) for name, _ in done) if m})
    return refresh.warehouse_summary(wh, rebuilt)


def apply_republished_lookup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild every month with the zone names of the latest published lookup
    and return the surge cells; no rows if the warehouse has them already."""
    src = Inputs(spark, data_dir)
    lines = current_lookup_lines(src.lookup_lines)
    version = lines.select(F.lit(LOOKUP_KEY).alias("filename"), "etag").distinct()
    wh = Warehouse(spark, warehouse or shared_dir(spark, "lookup"))
    if wh.ledger_run() < 0:
        # Cubes need no restoring: a new lookup rebuilds all of them.
        wh.append_ledger(src.tracked_ledger)
    done = refresh.apply_lookup(wh, src.trip_records, ZoneRoles(zones_from_lines(lines)), version)
    return wh.cube("surge_cube").where(F.lit(bool(done))).select(
        "month", "pickup_zone", "hour_of_day", "day_of_week", "median_dollars_per_mile", "trip_count")


def serve_answers_after_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The five answers, read from a stored warehouse after one refresh cycle."""
    src = Inputs(spark, data_dir)
    wh = _open_warehouse(src, src.file_ledger, "serve", warehouse)
    refresh.refresh_cycle(wh, src.bucket_listings, src.trip_records, src.roles)
    return all_answers(Answers(wh, cache=False))


class FullDisk(OSError):
    """The made-up failure of a recovery drill."""


class FailingOnce(Warehouse):
    """A warehouse whose storage fails after the new cubes are written."""

    def write_table(self, name: str, rows: DataFrame) -> int:
        raise FullDisk("no space left (drill)")


def answers_through_failed_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """A recovery drill: the five answers after a refresh that fails half-way
    (stage 'failed'; they are the old ones) and after its rerun ('finished')."""
    src = Inputs(spark, data_dir)
    wh = _open_warehouse(src, src.file_ledger, "drill", warehouse)
    try:
        refresh.refresh_cycle(FailingOnce(spark, wh.root), src.bucket_listings, src.trip_records, src.roles)
    except FullDisk:
        pass  # as intended
    failed = all_answers(Answers(wh, cache=False))
    refresh.refresh_cycle(wh, src.bucket_listings, src.trip_records, src.roles)
    finished = all_answers(Answers(wh, cache=False))
    return failed.select(F.lit("failed").alias("stage"), "*").unionByName(finished.select(F.lit("finished").alias("stage"), "*"))


def late_correction(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Apply republished drops and return the corrected months' surge cells."""
    src = Inputs(spark, data_dir)
    wh = _open_warehouse(src, src.file_ledger, "correction", warehouse)
    changes = refresh.detect_changes(listed_drops(src.bucket_listings), wh.ledger())
    corrected = changes.where(F.col("reason") == "updated")
    done = refresh.apply_pending(wh, src.trip_records, src.roles, corrected)
    months = sorted({m for m in (trip_month(f) for f, _ in done) if m})
    return wh.cube("surge_cube").where(F.col("month").isin(*months)).select(
        "month", "pickup_zone", "hour_of_day", "day_of_week", "median_dollars_per_mile",
        "trip_count")


def streaming_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Keep the warehouse current from the stream of bucket listings,
    starting from the recorded ledger; returns the final ledger.  Given the
    same ``warehouse`` again, it resumes after the last finished listing."""
    src = Inputs(spark, data_dir)
    wh = _open_warehouse(src, src.file_ledger, "stream-refresh", warehouse)
    stream = listing_stream(spark, f"{data_dir}/bucket_listings.parquet")
    return listing_streams.run_streaming_refresh(
        stream, wh, src.trip_records, src.roles, f"{wh.root}/checkpoint")


def replay_refresh_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which drops every listing cycle processes, replayed from an empty ledger."""
    return refresh.replay_refresh_cycles(Inputs(spark, data_dir).bucket_listings)


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object version ever listed, with its listing history."""
    return refresh.file_version_history(Inputs(spark, data_dir).bucket_listings)


def pay_share_over_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pay-share answer after each bucket listing."""
    src = Inputs(spark, data_dir)
    return refresh.pay_share_over_replay(src.bucket_listings, src.trip_records)


def listing_change_events(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Objects added, republished or removed between consecutive listings,
    from the listing stream.  Given the same ``state`` folder again, the
    stream resumes where it stopped."""
    out = state or shared_dir(spark, "listing-events")
    stream = listing_stream(spark, f"{data_dir}/bucket_listings.parquet")
    return listing_streams.run_listing_change_events(stream, out)


# ----------------------------------------------------------------- audits
def profile_drop_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and dirty-row counts of every published drop version."""
    src = Inputs(spark, data_dir)
    return audits.profile_drop_quality(src.trip_records, src.zones)


def unknown_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids used by current trips but missing from the lookup."""
    src = Inputs(spark, data_dir)
    return audits.unknown_location_ids(src.current_trips(), src.zones)


def zone_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone names shared by several ids once white space and case are ignored."""
    return audits.zone_name_collisions(Inputs(spark, data_dir).zones)


def stray_pickup_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup falls outside their file's month."""
    return audits.stray_pickup_months(Inputs(spark, data_dir).current_trips())


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge cells changed between the previous and current version of a drop."""
    src = Inputs(spark, data_dir)
    return audits.correction_impact(src.trip_records, src.roles)


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare, wait, sharing and pay figures per month, borough and zone."""
    src = Inputs(spark, data_dir)
    return rollup.dashboard_rollup(src.current_trips(), src.roles)


def drop_content_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest of every published version's trips, to notice rewritten files."""
    return versions.drop_content_digests(Inputs(spark, data_dir).trip_records)


def trip_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips that each correction withdrew or added."""
    return versions.trip_change_feed(Inputs(spark, data_dir).trip_records)


def answer_coverage_over_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each answer's window was published at every bucket listing."""
    src = Inputs(spark, data_dir)
    return audits.answer_coverage_over_replay(src.bucket_listings, src.trip_records)


# ------------------------------------------------------------------ fleet
def zone_car_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, drop-offs and the cars needed at midnight, by day and zone."""
    src = Inputs(spark, data_dir)
    return fleet.zone_car_balance(src.current_trips(), src.roles)


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at one moment, by day and licensee."""
    return fleet.peak_trips_under_way(Inputs(spark, data_dir).current_trips())


def sharing_potential(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Lone trips that could have shared a car, by month and zone pair."""
    src = Inputs(spark, data_dir)
    return fleet.sharing_potential(src.current_trips(), src.roles, minutes)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone, date and hour of the latest month, next to a forecast
    from earlier months."""
    src = Inputs(spark, data_dir)
    return fleet.demand_forecast(src.current_trips(), src.roles, src.file_months())


# -------------------------------------------------------- clock questions
def resolve_windows(spark: SparkSession, data_dir: str, as_of=windows.DEFAULT_AS_OF) -> DataFrame:
    """Month and day windows for a clock reading."""
    return windows.resolve_windows(Inputs(spark, data_dir).trip_records, as_of)


def surge_hotspots_as_of(spark: SparkSession, data_dir: str, as_of=windows.DEFAULT_AS_OF,
                         min_trips: int = 200, k: int = 100) -> DataFrame:
    """Surge hotspots of the latest complete month with a minimum count."""
    src = Inputs(spark, data_dir)
    ended = windows.completed_months(src.file_months(), as_of)
    # Only the completed month's drops are read (selected by file name).
    trips = src.current_trips().where(
        F.col("filename").isin(*src.files_of_month(ended[0] if ended else None)))
    return windows.surge_hotspots_as_of(src.trip_records, trips, src.roles, as_of, min_trips, k)


def wait_percentiles_as_of(spark: SparkSession, data_dir: str, as_of=windows.DEFAULT_AS_OF,
                           days: int = 30, hour: int = 8, k: int = 25) -> DataFrame:
    """Worst p90 wait zones at 8 AM over trailing pickup days."""
    src = Inputs(spark, data_dir)
    return windows.wait_percentiles_as_of(src.current_trips(), src.roles, as_of, days, hour, k)


def wait_percentiles_grid(spark: SparkSession, data_dir: str, as_of=windows.DEFAULT_AS_OF,
                          days: int = 30) -> DataFrame:
    """p50 and p90 wait for every zone and hour over trailing pickup days."""
    src = Inputs(spark, data_dir)
    return windows.wait_percentiles_grid(src.current_trips(), src.roles, as_of, days)


def shared_match_rate_as_of(spark: SparkSession, data_dir: str, as_of=windows.DEFAULT_AS_OF,
                            days: int = 90, min_requests: int = 500, k: int = 20) -> DataFrame:
    """Match rate over trailing pickup days counting every matched trip."""
    src = Inputs(spark, data_dir)
    return windows.shared_match_rate_as_of(src.current_trips(), src.roles, as_of, days,
                                           min_requests, k)


def driver_pay_share_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay share for the three named licensees over the configured months."""
    return windows.driver_pay_share_named(Inputs(spark, data_dir).current_trips())


def rush_hour_shift_exact(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """True median rush-hour duration per half of the configured window."""
    src = Inputs(spark, data_dir)
    return windows.rush_hour_shift_exact(src.current_trips(), src.roles, k=k)


def surge_cells_for_zone(spark: SparkSession, data_dir: str, zone: str | None = None,
                         month: str | None = None) -> DataFrame:
    """Drill-down into one pickup zone's hour and weekday cells.  Without a
    zone, the zone of the month's top surge hotspot is drilled into; without
    a month, the latest one."""
    src = Inputs(spark, data_dir)
    trips = src.current_trips()
    if zone is None:
        month = month or latest_month_with_rows(cubes.fare_rows(trips, src.roles), src.file_months()) or NO_MONTH
        trips = trips.where(F.col("filename").isin(*src.files_of_month(month)))
        top = questions.surge_hotspots(cubes.surge_cube(trips, src.roles), k=1, month=month).collect()
        zone = top[0]["pickup_zone"] if top else None
    return windows.surge_cells_for_zone(trips, src.roles, zone, month)


# --------------------------------------------------------------- sketches
def surge_cube_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median fare per mile per month and cell from per-drop sketches."""
    src = Inputs(spark, data_dir)
    return sketches.surge_from_sketches(cubes.surge_sketches(src.current_trips(), src.roles))


def wait_percentiles_sketch(spark: SparkSession, data_dir: str, as_of=windows.DEFAULT_AS_OF,
                            days: int = 30) -> DataFrame:
    """Approximate p50 and p90 wait per zone and hour from daily sketches."""
    src = Inputs(spark, data_dir)
    return sketches.wait_grid_from_sketches(
        cubes.daily_wait_sketches(src.current_trips(), src.roles), as_of, days)


def rush_cube_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rush-hour duration per month and borough pair."""
    src = Inputs(spark, data_dir)
    return sketches.rush_from_sketches(cubes.rush_sketches(src.current_trips(), src.roles))


# -------------------------------------------------------- trip streaming
def streaming_pay_cube(spark: SparkSession, data_dir: str, state: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Pay cube maintained from the stream of trip rows.  Given the same
    ``state`` folder again, the stream resumes where it stopped."""
    out = state or shared_dir(spark, "stream-pay")
    return trip_streams.run_streaming_pay_cube(
        trip_stream(spark, f"{data_dir}/trip_records.parquet", files_per_batch=files_per_batch), out)


def streaming_shared_cube(spark: SparkSession, data_dir: str, state: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Shared cube maintained from the stream of trip rows.  Given the same
    ``state`` folder again, the stream resumes where it stopped."""
    src = Inputs(spark, data_dir)
    out = state or shared_dir(spark, "stream-shared")
    return trip_streams.run_streaming_shared_cube(
        trip_stream(spark, f"{data_dir}/trip_records.parquet", files_per_batch=files_per_batch), src.roles, out)


def streaming_daily_wait_histogram(spark: SparkSession, data_dir: str, state: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Daily wait histogram maintained from the stream of trip rows.  Given the same
    ``state`` folder again, the stream resumes where it stopped."""
    src = Inputs(spark, data_dir)
    out = state or shared_dir(spark, "stream-wait")
    return trip_streams.run_streaming_daily_wait_histogram(
        trip_stream(spark, f"{data_dir}/trip_records.parquet", files_per_batch=files_per_batch), src.roles, out)
