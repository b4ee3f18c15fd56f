"""Answer the questions from a warehouse, the way a dashboard does.

Cubes are read once per refresh and kept in memory (they are aggregates, a
small fraction of the trips); every answer is then a pruned scan of a cached
cube plus a small aggregate and top-k, with no trip scan and no percentile
computation on the query path.
"""

from __future__ import annotations

import functools
import logging
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube import schemas
from tripcube.plans import questions, sketches, windows
from tripcube.session import stored
from tripcube.sources.warehouse import Warehouse

# Cubes whose rows are cells (zones, hours, boroughs, licensees), however many
# trips there are: one task answers from them without a shuffle.
CELL_CUBES = ("surge_cube", "shared_cube", "pay_cube", "rush_cube")

QUESTIONS = ("surge_hotspots", "worst_wait_zones", "shared_match_rate", "driver_pay_share",
             "rush_hour_shift")

log = logging.getLogger(__name__)


def planned(method):
    """Keep the built DataFrame of an answer per set of arguments until the
    next reload: asking again re-executes the same plan over the cached
    cubes without re-analysing it."""
    @functools.wraps(method)
    def wrapper(self, *args, **kwargs):
        key = (method.__name__, args, tuple(sorted(kwargs.items())))
        if key not in self._plans:
            self._plans[key] = method(self, *args, **kwargs)
        return self._plans[key]
    return wrapper


class Answers:
    def __init__(self, warehouse: Warehouse, cache: bool = True):
        self.warehouse = warehouse
        self.cache = cache
        # (cube, month, write) -> its cached rows and their number.
        self._cached: dict[tuple, tuple[DataFrame, int]] = {}
        self._hotspots: DataFrame | None = None
        self._tables = -1
        self.reload()

    def reload(self) -> None:
        """Follow the warehouse's newest ledger (after a refresh).  Months that
        it left alone stay cached, so only corrected ones are read again."""
        self._held, tables = self.warehouse.held()
        for key in [k for k in self._cached if self._held.get(k[1]) != k[2]]:
            self._cached.pop(key)[0].unpersist()
        self._plans = {}
        self._months: dict[str, list[str]] = {}
        if tables != self._tables:
            if self._hotspots is not None:
                self._hotspots.unpersist()
            self._hotspots, self._tables = self.warehouse.table("wait_hotspots", tables), tables
            if self.cache:
                # At most k rows by construction.
                self._hotspots = self._hotspots.coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)

    def _month(self, name: str, month: str | None) -> tuple[DataFrame, int]:
        key = (name, month, self._held[month])
        if key not in self._cached:
            rows = self.warehouse.cube_months(name, {month: self._held[month]}).persist(StorageLevel.MEMORY_AND_DISK)
            self._cached[key] = rows, rows.count()
        return self._cached[key]

    def months(self, name: str) -> list[str]:
        """Sorted months present in a cube."""
        if name not in self._months:
            if self.cache:
                found = [m for m in self._held if self._month(name, m)[1]]
            else:
                found = [r[0] for r in self.cube(name).select("month").distinct().collect()]
            self._months[name] = sorted(m for m in found if m is not None)
        return self._months[name]

    def cube(self, name: str) -> DataFrame:
        if not self.cache or not self._held:
            return self.warehouse.cube_months(name, self._held)
        whole = functools.reduce(DataFrame.unionByName, [self._month(name, m)[0] for m in self._held])
        return whole.coalesce(1) if name in CELL_CUBES else whole

    # The five questions.
    @planned
    def surge_hotspots(self, k: int = 100) -> DataFrame:
        months = self.months("surge_cube")
        return questions.surge_hotspots(self.cube("surge_cube"), k=k,
                                        month=months[-1] if months else "")

    @planned
    def worst_wait_zones(self) -> DataFrame:
        return questions.worst_wait_zones(self._hotspots)

    @planned
    def shared_match_rate(self, lookback_days: int = 90, min_requests: int = 500,
                          k: int = 20) -> DataFrame:
        months = self.months("shared_cube")
        return questions.shared_match_rate(self.cube("shared_cube"), lookback_days,
                                           min_requests, k,
                                           end_month=months[-1] if months else "")

    @planned
    def driver_pay_share(self) -> DataFrame:
        return questions.driver_pay_share(self.cube("pay_cube"))

    @planned
    def rush_hour_shift(self, min_size: int = 100, k: int = 10) -> DataFrame:
        monthly = self.cube("rush_cube").drop("filename")
        months = self.months("rush_cube")
        split = months[len(months) // 2] if months else ""
        return questions.rush_hour_shift(monthly, min_size=min_size, k=k, split=split)

    # Clock-based answers from the daily cubes.
    @planned
    def wait_percentiles_grid(self, as_of=windows.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
        return windows.wait_percentiles_from_histogram(self.cube("daily_wait_histogram"),
                                                       as_of, days)

    @planned
    def shared_match_rate_as_of(self, as_of=windows.DEFAULT_AS_OF, days: int = 90,
                                min_requests: int = 500, k: int = 20) -> DataFrame:
        lo, hi = windows.trailing_days(as_of, days)
        return windows.shared_rate_from_daily(self.cube("daily_shared_cube"), lo, hi,
                                              min_requests, k)

    @planned
    def rush_hour_shift_exact(self, window=windows.RUSH_WINDOW, k: int = 10) -> DataFrame:
        return windows.rush_hour_shift_from_histogram(self.cube("daily_duration_histogram"),
                                                      window, k)

    @planned
    def wait_percentiles_sketch(self, as_of=windows.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
        return sketches.wait_grid_from_sketches(self.cube("daily_wait_sketch"), as_of, days)


def all_answers(answers: Answers) -> DataFrame:
    """The five answers in one table (see ``schemas.ANSWERS``).  Each is
    computed and stored by itself, and its time is logged."""
    found = []
    for question in QUESTIONS:
        started = time.perf_counter()
        answer = getattr(answers, question)()
        own = set(answer.columns)
        found.append(stored(answer.select(*[
            (F.lit(question) if f.name == "question" else F.col(f.name) if f.name in own else F.lit(None))
            .cast(f.dataType).alias(f.name) for f in schemas.ANSWERS]), f"answer-{question}"))
        log.info("%s answered in %.2f s", question, time.perf_counter() - started)
    return functools.reduce(DataFrame.unionByName, found)
