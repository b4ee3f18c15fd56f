"""The cube warehouse: plain Parquet folders under one root.

Layout::

    <root>/cubes/<cube>/write=<id>/month=YYYY-MM/part-*.parquet
    <root>/cubes/trip_measures/write=<id>/part-*.parquet
    <root>/tables/<table>/write=<id>/part-*.parquet     small tables, replaced whole
    <root>/ledger/run=<n>/part-*.parquet                one full ledger per run

Nothing stored is ever overwritten.  A refresh writes the new rows of its months
under a new id and then the ledger, which says for every file which write holds
its month's cubes and which one the small tables.  Readers follow the newest
ledger, so all tables change at once, with that one write.  If a refresh fails
before it, readers keep the old answers, the drops stay pending, and what was
written belongs to nobody.  A month that a write covers without having rows for
it is empty.

There is one writer per warehouse; readers re-read after a refresh.  Folders that
no recent ledger names can be removed at any time.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube import schemas
from tripcube.functions.expressions import month_from_filename

# What a ledger row says besides the ledger's own columns: the writes that hold
# its month's cubes and the small tables.
HELD = schemas.struct_of(*[(f.name, f.dataType) for f in schemas.LEDGER], ("cubes_write", schemas.L),
                         ("tables_write", schemas.L), ("run", schemas.L))

# Cubes that answers read by hour: rows lie in order of hour and zone, so that
# a read of one hour skips most files and row groups.
HOUR_ORDER = ["month", "hour_of_day", "pickup_zone"]

# Trips that one task sorts or adds up, however many there are.
TASK_ROWS = 500_000

# Tables as large as the trips, with the month in their rows: folders by month
# would have every task sort all that it writes.
UNSORTED = {"trip_measures"}

SMALL_TABLES = {"wait_hotspots": schemas.WAIT_HOTSPOTS, "recent_wait_hotspots": schemas.RECENT_WAIT_HOTSPOTS}

# Cube name -> stored schema (month is the partition column).
CUBE_SCHEMAS = {
    "fare_distribution": schemas.FARE_DISTRIBUTION,
    "surge_cube": schemas.SURGE_CUBE,
    "surge_sketch": schemas.SURGE_SKETCH,
    "daily_fare_histogram": schemas.DAILY_FARE_HISTOGRAM,
    "wait_distribution": schemas.WAIT_DISTRIBUTION,
    "daily_wait_histogram": schemas.DAILY_WAIT_HISTOGRAM,
    "daily_wait_sketch": schemas.struct_of(
        ("month", schemas.S), ("pickup_date", schemas.DT), ("pickup_zone", schemas.S),
        ("hour_of_day", schemas.I), ("sketch", schemas.T.BinaryType()),
        ("sample_size", schemas.L)),
    "shared_cube": schemas.SHARED_CUBE,
    "daily_shared_cube": schemas.DAILY_SHARED_CUBE,
    "pay_cube": schemas.PAY_CUBE,
    "rush_cube": schemas.RUSH_CUBE,
    "daily_duration_histogram": schemas.DAILY_DURATION_HISTOGRAM,
    "rush_sketch": schemas.struct_of(
        ("month", schemas.S), ("filename", schemas.S), ("pickup_borough", schemas.S),
        ("dropoff_borough", schemas.S), ("sketch", schemas.T.BinaryType()),
        ("sample_size", schemas.L)),
    # A row a trip, from which a refresh builds all other cubes.
    "trip_measures": schemas.struct_of(
        ("month", schemas.S), ("filename", schemas.S), ("hvfhs_license_num", schemas.S), ("PULocationID", schemas.I),
        ("DOLocationID", schemas.I), ("pickup_date", schemas.DT), ("hour_of_day", schemas.I), ("dpm", schemas.D),
        ("wait_seconds", schemas.D), ("trip_time", schemas.L), ("requested", schemas.B), ("matched", schemas.B),
        ("gross", schemas.D), ("pay", schemas.D)),
}


def in_hour_order(rows: DataFrame, count: int, *then: str) -> DataFrame:
    """``rows`` (at most ``count``) dealt out in ranges of hour and zone, sorted by those
    and the columns ``then``, and kept on the executors' disks: cubes of hours and zones
    are built from them without another shuffle, and what they sort is nearly in order
    already.  The caller unpersists them."""
    dealt = (rows.repartitionByRange(1 + count // TASK_ROWS, *HOUR_ORDER)
             .sortWithinPartitions(*HOUR_ORDER, *then).persist(StorageLevel.DISK_ONLY))
    dealt.count()  # Spark knows how they lie once they are kept
    return dealt


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # What this writer has stored since the last ledger: month -> write.
        self._new_cubes: dict[str | None, int] = {}
        self._new_tables: int | None = None

    # ------------------------------------------------------------ reads
    def _read(self, path: str, schema) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as err:  # a table never written reads as empty
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def _newest_ledger(self) -> DataFrame:
        runs = self._read(f"{self.root}/ledger", HELD)
        # One row by construction: a bounded broadcast.
        return runs.join(F.broadcast(runs.agg(F.max("run").alias("run"))), "run")

    def ledger(self) -> DataFrame:
        return self._newest_ledger().select(*schemas.LEDGER.fieldNames())

    def ledger_run(self) -> int:
        latest = self._read(f"{self.root}/ledger", HELD).agg(F.max("run")).collect()[0][0]
        return -1 if latest is None else int(latest)

    def held(self) -> tuple[dict[str | None, int], int | None]:
        """Which write holds each month's cubes, and which one the small
        tables, by the newest ledger (one row a file)."""
        rows = (self._newest_ledger().select(month_from_filename("filename").alias("month"), "cubes_write", "tables_write")
                .distinct().collect())
        return ({r["month"]: r["cubes_write"] for r in rows if r["cubes_write"] is not None},
                max((r["tables_write"] for r in rows if r["tables_write"] is not None), default=None))

    def cube_months(self, name: str, months: dict[str | None, int]) -> DataFrame:
        """The rows of ``months`` in a cube, each as a given write left it."""
        schema = CUBE_SCHEMAS[name]
        by_write: dict[int, list[str | None]] = {}
        for month, write in months.items():
            by_write.setdefault(write, []).append(month)
        wanted = F.lit(False)
        for write, of in by_write.items():
            own = F.col("month").isin([m for m in of if m is not None])
            wanted = wanted | ((F.col("write") == write) & (own | F.col("month").isNull() if None in of else own))
        rows = self._read(f"{self.root}/cubes/{name}", _with_write(schema))
        return rows.where(wanted).select(*schema.fieldNames())

    def cube(self, name: str) -> DataFrame:
        """A cube as the newest ledger has it."""
        return self.cube_months(name, self.held()[0])

    def written_cube(self, name: str, write: int) -> DataFrame:
        """All that one write stored of a cube."""
        schema = CUBE_SCHEMAS[name]
        rows = self._read(f"{self.root}/cubes/{name}", _with_write(schema))
        return rows.where(F.col("write") == write).select(*schema.fieldNames())

    def next_cube(self, name: str) -> DataFrame:
        """A cube as it will be once the ledger is written."""
        return self.cube_months(name, self.held()[0] | self._new_cubes)

    def table(self, name: str, write: int | None) -> DataFrame:
        schema = SMALL_TABLES[name]
        if write is None:
            return self.spark.createDataFrame([], schema)
        return self._read(f"{self.root}/tables/{name}/write={write}", schema)

    def wait_hotspots(self) -> DataFrame:
        return self.table("wait_hotspots", self.held()[1])

    # ----------------------------------------------------------- writes
    def write_cube(self, name: str, rows: DataFrame, write: int | None = None, dealt: bool = False) -> int:
        """Store ``rows`` of a cube by month; returns the id of the write.
        Readers see them once a ledger names it.  ``dealt`` rows follow from
        those of :func:`in_hour_order`."""
        write = write or time.time_ns()
        columns = CUBE_SCHEMAS[name].fieldNames()
        if set(HOUR_ORDER) <= set(columns):
            rows = (rows if dealt else rows.repartitionByRange(*HOUR_ORDER)).sortWithinPartitions(*HOUR_ORDER)
        writer = rows.select(*columns).write
        if name not in UNSORTED:
            writer = writer.partitionBy("month")
        writer.parquet(f"{self.root}/cubes/{name}/write={write}")
        return write

    def write_table(self, name: str, rows: DataFrame) -> int:
        """Store a small table whole; returns the id of the write."""
        write = time.time_ns()
        rows.select(*SMALL_TABLES[name].fieldNames()).write.parquet(f"{self.root}/tables/{name}/write={write}")
        return write

    def hold(self, months: list[str | None], write: int) -> None:
        """Let the next ledger name ``write`` for the cubes of ``months``."""
        self._new_cubes |= dict.fromkeys(months, write)

    def hold_tables(self, write: int) -> None:
        self._new_tables = write

    def append_ledger(self, ledger: DataFrame) -> int:
        """Write the whole ledger as the next run; returns the run number.
        This is the moment at which new cubes and tables count."""
        cubes, tables = self.held()
        cubes, tables = cubes | self._new_cubes, self._new_tables or tables
        run = self.ledger_run() + 1
        held = self.spark.createDataFrame(list(cubes.items()), "held_month string, cubes_write bigint")
        (ledger.select(*schemas.LEDGER.fieldNames())
         .join(F.broadcast(held), month_from_filename("filename").eqNullSafe(F.col("held_month")), "left")  # a row a month
         .drop("held_month").withColumn("tables_write", F.lit(tables).cast("bigint"))
         .withColumn("run", F.lit(run).cast("bigint"))
         .write.mode("append").partitionBy("run").parquet(f"{self.root}/ledger"))
        self._new_cubes, self._new_tables = {}, None
        return run


def _with_write(schema):
    return schemas.struct_of(*[(f.name, f.dataType) for f in schema], ("write", schemas.L))
