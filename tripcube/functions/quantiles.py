"""Exact interpolated percentiles that never hold a whole group in one task,
and mergeable quantile sketches.

Exact percentiles (``PERCENTILE_CONT`` semantics: the value at position
``q * (n - 1)`` of the sorted values, interpolating linearly) need the
values around one rank of each group.  Spark's ``percentile`` aggregate
merges every distinct value of a group into one buffer in one task, which a
hot group (an airport zone can hold a tenth of all trips) cannot afford.

:func:`exact_percentiles` treats groups of every size alike:

1. Distinct values are counted per (group, value), shuffled on both, so a
   hot group spreads over the cluster.
2. Those counts are added up per order-preserving log bucket.  Cumulated over
   a group's buckets they tell which bucket holds each wanted rank.
3. Only the distinct values of those buckets are ranked, one bucket at a time.

The input is read once: the second and third step share the first one's
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per factor e of the value, as a power of two: a bucket spans a
# thousandth of its value.
BUCKET_BITS = 10
# Offset that keeps positive, zero and negative buckets apart and ordered:
# |ln(v)| * 2**42 < 2**52 for every finite double.
_SIGN_OFFSET = 1 << 52


def order_bucket(v: Column, bits: int = BUCKET_BITS) -> Column:
    """Order-preserving integer bucket of a double at scale 2**bits per
    factor e: v1 <= v2 implies bucket(v1) <= bucket(v2).  ``Math.log`` is
    semi-monotonic and scaling by a power of two is exact, so
    floor(ln(v) * 2**bits) never inverts an order, and the buckets of a finer
    scale nest exactly inside those of a coarser one."""
    inf = float("inf")
    k = float(2 ** bits)
    return (
        F.when(F.isnan(v), F.lit(3 * _SIGN_OFFSET))
        .when(v == F.lit(inf), F.lit(2 * _SIGN_OFFSET + 1))
        .when(v == F.lit(-inf), F.lit(-2 * _SIGN_OFFSET - 1))
        .when(v > 0, F.lit(_SIGN_OFFSET) + F.floor(F.log(v) * k))
        .when(v < 0, F.lit(-_SIGN_OFFSET) - F.floor(F.log(-v) * k))
        .otherwise(F.lit(0))
        .cast("long")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    count_name: str | None = "n",
    weight: str | None = None,
) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group of ``keys``.

    ``df`` holds raw rows (each counts once) or, with ``weight``, histogram
    rows ``(keys, value, weight)``.  NULL values are ignored; NULL keys form
    their own group.  Returns one row per group that has a value:
    ``keys + names (+ count_name)``; ``count_name`` is the number of values.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    counts = (
        df.where(F.col(value).isNotNull())
        .select(F.struct(*keys).alias("_g"), F.col(value).cast("double").alias("_v"), w.alias("_w"))
        .where(F.col("_w") > 0)
        .groupBy("_g", "_v").agg(F.sum("_w").alias("_c"))
        # Never NULL, and declared so: a NULL check on one side of the join
        # below would keep its sides from sharing the shuffle.
        .withColumn("_b", F.coalesce(order_bucket(F.col("_v")), F.lit(0)))
    )
    group = Window.partitionBy("_g")
    buckets = (
        counts.groupBy("_g", "_b").agg(F.sum("_c").alias("_in"))
        .withColumn("_end", F.sum("_in").over(group.orderBy("_b")))
        .withColumn("_n", F.sum("_in").over(group))
        .withColumn("_start", F.col("_end") - F.col("_in"))
    )
    places = [F.lit(float(q)) * (F.col("_n") - 1).cast("double") for q in probs]
    ranks = [rank(place) for place in places for rank in (F.floor, F.ceil)]
    wanted = F.lit(False)
    for rank in ranks:
        wanted = wanted | ((rank >= F.col("_start")) & (rank < F.col("_end")))
    by_value = Window.partitionBy("_g", "_b").orderBy("_v")
    ranked = (
        counts.join(buckets.where(wanted).select("_g", "_b", "_start", "_n"), ["_g", "_b"])
        .withColumn("_to", F.col("_start") + F.sum("_c").over(by_value))
        .withColumn("_from", F.col("_to") - F.col("_c"))
    )
    found = ranked.groupBy("_g", "_n").agg(*[
        F.max(F.when((rank >= F.col("_from")) & (rank < F.col("_to")), F.col("_v"))).alias(f"_r{i}")
        for i, rank in enumerate(ranks)])
    out = [F.col("_g")[k].alias(k) for k in keys] + _interpolated(places, names)
    if count_name:
        out.append(F.col("_n").alias(count_name))
    return found.select(*out)


def _interpolated(places: Sequence[Column], names: Sequence[str]) -> list[Column]:
    """The values at ``places``, from those at the ranks around them."""
    out = []
    for i, (place, name) in enumerate(zip(places, names)):
        low, high = F.col(f"_r{2 * i}"), F.col(f"_r{2 * i + 1}")
        between = place - F.floor(place)
        out.append(F.when(between == 0, low).otherwise(low + between * (high - low)).alias(name))
    return out


def percentiles_in_place(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                         names: Sequence[str], count_name: str = "n") -> DataFrame:
    """As :func:`exact_percentiles` of raw rows, for many small groups whose rows
    already lie together: each partition is sorted, on disk if need be, and nothing
    is shuffled."""
    group = Window.partitionBy(*keys)
    ranked = (
        df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
        .withColumn("_rank", F.row_number().over(group.orderBy("_v")) - 1)
        .withColumn("_n", F.count(F.lit(1)).over(group))
    )
    places = [F.lit(float(q)) * (F.col("_n") - 1).cast("double") for q in probs]
    ranks = [rank(place) for place in places for rank in (F.floor, F.ceil)]
    found = ranked.where(F.col("_rank").isin(*ranks)).groupBy(*keys, "_n").agg(*[
        F.max(F.when(F.col("_rank") == rank, F.col("_v"))).alias(f"_r{i}") for i, rank in enumerate(ranks)])
    return found.select(*keys, *_interpolated(places, names), F.col("_n").alias(count_name))


# ------------------------------------------------------------ sketches
# KLL accuracy parameter: normalized rank error well under 1 % for any n.
SKETCH_K = 2048


def kll_sketch(value) -> Column:
    """Mergeable KLL quantile sketch of a double column (an aggregate)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.kll_sketch_agg_double(v.cast("double"), SKETCH_K)


def kll_merge(sketch) -> Column:
    """Merge KLL sketches of any number of drops or days (an aggregate)."""
    return F.kll_merge_agg_double(F.col(sketch) if isinstance(sketch, str) else sketch, SKETCH_K)


def kll_quantile(sketch, q: float) -> Column:
    s = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.kll_sketch_get_quantile_double(s, F.lit(float(q)))
