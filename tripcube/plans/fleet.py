"""Questions of those who place cars: where cars pile up, how many are under way
at once, who could have shared a ride, and how many pickups to expect.

Trips are first added up by moment, place or hour, so windows run over distinct
moments of a day or month, whose number does not grow with the trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcube import schemas
from tripcube.functions.expressions import flag_is, month_start
from tripcube.operators.joins import ZoneRoles, with_both_zones, with_pickup_zone


def _peaks(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The highest level that ``change`` adds up to on each day, from 0 when the
    day begins, and the first moment with it.

    ``changes`` has the keys, ``moment`` and ``change``; all changes of one
    moment count at once."""
    day = F.to_date("moment")
    moments = changes.groupBy(*keys, "moment").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy(*keys, day).orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    levels = moments.select(*keys, day.alias("day"), "moment", "change", F.sum("change").over(so_far).alias("level"))
    return levels.groupBy(*keys, "day").agg(
        F.sum("change").alias("net"), F.max("level").alias("peak"), F.min_by("moment", F.struct(-F.col("level"), "moment")).alias("at"))


def zone_car_balance(trips: DataFrame, roles: ZoneRoles) -> DataFrame:
    """Pickups and drop-offs of every zone and day, the cars it needs when the
    day begins so that no pickup lacks one, and those left when it ends.

    Each end of a trip counts by itself, if its time is known and its place is in
    the lookup.  At one moment, cars arrive before others leave."""
    pickups = trips.join(roles.pickup, "PULocationID").select(
        F.col("pickup_zone").alias("zone"), F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change"))
    dropoffs = trips.join(roles.dropoff, "DOLocationID").select(
        F.col("dropoff_zone").alias("zone"), F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change"))
    ends = pickups.unionByName(dropoffs).where(F.col("moment").isNotNull())
    totals = ends.groupBy("zone", F.to_date("moment").alias("day")).agg(
        F.count_if(F.col("change") == 1).alias("pickups"), F.count_if(F.col("change") == -1).alias("dropoffs"))
    needed = _peaks(ends, ["zone"]).select(F.struct("zone", "day").alias("_key"), F.greatest("peak", F.lit(0)).alias("cars_needed"))
    return (totals.withColumn("_key", F.struct("zone", "day")).join(needed, "_key")
            .select("day", "zone", "pickups", "dropoffs", "cars_needed",
                    (F.col("cars_needed") + F.col("dropoffs") - F.col("pickups")).alias("cars_left")))


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The most trips under way at one moment, by licensee and day, and the
    first moment with as many.  Trips past midnight count on every day they touch."""
    who = "hvfhs_license_num"
    rides = trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    ends = rides.select(who, F.explode(F.array(
        F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change")))).alias("e")).select(who, "e.*")
    # Midnight is a moment of every day, with whatever was carried over.
    midnights = ends.select(who, F.to_date("moment").cast("timestamp_ntz").alias("moment"), F.lit(0).alias("change")).distinct()
    days = Window.partitionBy(who).orderBy("day")
    after = F.sum("net").over(days.rowsBetween(Window.unboundedPreceding, 0))
    found = _peaks(ends.unionByName(midnights), [who]).select(
        who, "day", "at", "peak", "net", after.alias("after"), F.lead("day").over(days).alias("following"))
    # Days on which nobody set out or arrived, but trips went on.
    between = found.where((F.col("after") > 0) & (F.datediff("following", "day") > 1)).select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("following", 1))).alias("day"), who,
        F.col("after").alias("peak_trips"))
    return found.select("day", who, (F.col("after") - F.col("net") + F.col("peak")).alias("peak_trips"),
                        F.col("at").alias("peak_from")).unionByName(
        between.withColumn("peak_from", F.col("day").cast("timestamp_ntz"))).where("peak_trips > 0")


def sharing_potential(trips: DataFrame, roles: ZoneRoles, minutes: int = 5) -> DataFrame:
    """Trips that rode alone, by month and zone pair, and how many of them could
    have been put into pairs whose pickups lie at most ``minutes`` apart.

    In order of time, trips fall into runs without a longer gap.  Neighbours in
    a run can always share, so a run leaves one trip alone at most.  Rows that
    repeat a trip of the same drop are one trip."""
    pair = ["month", "pickup_zone", "dropoff_zone"]
    alone = with_both_zones(trips.dropDuplicates(["filename", *schemas.TRIP_COLUMN_NAMES]).where(
        ~flag_is("shared_match_flag") & F.col("pickup_datetime").isNotNull()), roles)
    moments = alone.groupBy(*pair, "pickup_datetime").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*pair).orderBy("pickup_datetime")
    before = F.lag("pickup_datetime").over(in_order)
    gap = F.timestamp_diff("MICROSECOND", before, F.col("pickup_datetime")) > minutes * 60_000_000
    runs = (moments.withColumn("_new", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("_run", F.sum("_new").over(in_order))
            .groupBy(*pair, "_run").agg(F.sum("n").alias("n")))
    return runs.groupBy(*pair).agg(F.sum("n").alias("trips_alone"), F.sum(F.col("n") - F.col("n") % 2).alias("shareable_trips"))


def demand_forecast(trips: DataFrame, roles: ZoneRoles, months: Sequence[str], trust: float = 6.0) -> DataFrame:
    """Pickups of every zone, date and hour of the last of ``months``, and how
    many the earlier ones let expect.

    A zone's mean for the weekday and hour rests on a dozen days.  It leans
    on what the zone's mean for the hour and the city's weekdays suggest,
    which counts as much as ``trust`` days."""
    cell, last, earlier = ["zone", "weekday", "hour_of_day"], max(months, default=None), sorted(set(months))[:-1]
    spark = trips.sparkSession
    starts = spark.createDataFrame([(m,) for m in earlier], "month string").select(month_start("month").alias("first"))
    dates = lambda start: F.explode(F.sequence(start, F.last_day(start))).alias("pickup_date")
    weekday = F.weekday("pickup_date").alias("weekday")
    rides = (with_pickup_zone(trips, roles).where(F.col("pickup_datetime").isNotNull())
             .groupBy(F.coalesce("pickup_zone", F.lit("")).alias("zone"), F.col("pickup_zone").isNull().alias("unnamed"),
                      F.to_date("pickup_datetime").alias("pickup_date"), F.hour("pickup_datetime").alias("hour_of_day"))
             .agg(F.count(F.lit(1)).alias("trips")))
    zone = F.struct("zone", "unnamed")
    rides = rides.select(zone.alias("zone"), "pickup_date", "hour_of_day", "trips")
    zones = roles.pickup.select(F.struct(F.coalesce("pickup_zone", F.lit("")).alias("zone"),
                                         F.col("pickup_zone").isNull().alias("unnamed")).alias("zone")).distinct()
    calendar = starts.select(dates(F.col("first")))
    days = calendar.groupBy(weekday).agg(F.count(F.lit(1)).alias("days"))
    past = rides.join(F.broadcast(calendar), "pickup_date").groupBy("zone", weekday, "hour_of_day").agg(F.sum("trips").alias("seen"))
    # A row for each zone, weekday and hour: as many as there are names, whatever the trips.
    grid = (zones.select("zone", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")).join(days, "weekday"))
    cells = grid.join(past, cell, "left").fillna(0, ["seen"])
    whole, by_hour, by_day = (Window.partitionBy(*keys) for keys in (["hour_of_day"], ["zone", "hour_of_day"], ["weekday", "hour_of_day"]))
    total = lambda column, window: F.sum(column).over(window).cast("double")
    usual = total("seen", by_hour) / total("days", by_hour)
    lift = F.coalesce(F.try_divide(total("seen", by_day) / total("days", by_day), total("seen", whole) / total("days", whole)), F.lit(1.0))
    expected = cells.select(*cell, ((F.col("seen") + trust * usual * lift) / (F.col("days") + trust)).alias("expected_trips"))
    ahead = spark.createDataFrame([(last,)], "month string").select(dates(month_start("month"))).select("pickup_date", weekday)
    return (expected.join(F.broadcast(ahead), "weekday").join(rides, ["zone", "pickup_date", "hour_of_day"], "left")
            .select(F.when(~F.col("zone.unnamed"), F.col("zone.zone")).alias("pickup_zone"), "pickup_date", "hour_of_day",
                    F.coalesce("trips", F.lit(0)).alias("trips"), "expected_trips"))
