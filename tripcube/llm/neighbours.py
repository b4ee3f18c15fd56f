"""Nearest neighbours by inner product along shifted Hilbert curves.

Every curve orders all vectors by their place on a Hilbert curve through a
random projection, shifted by a random amount.  The order is range-partitioned
into blocks of about equal size.  A query meets the blocks in a window around
its own place on each curve; what it finds there is merged and ranked anew.

Equal vectors are searched for once and stand for all their ids afterwards, so
a vector that many rows share makes no large group.  Vectors that are almost
equal can share one place on a curve; such a place is dealt over several blocks,
and a query that meets one of them meets all.  Vectors that lie evenly in
all directions have no order that keeps neighbours close; the default window is
wide enough to find nine in ten even then.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcube.session import stored

#: Dimensions of a projection, and bits for each of them.
AXES, BITS = 6, 8


def hilbert(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer points (rows), by Skilling's
    transformation of coordinates to the transposed index."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(axes):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            place = place << 1 | (x[i] >> bit & 1)
    return place


def curve_places(vectors: np.ndarray, curves: int, seed: int = 31) -> np.ndarray:
    """The place of each vector (row) on every curve (column)."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    places = []
    for curve in range(curves):
        rng = np.random.default_rng([seed, curve, vectors.shape[1]])
        spread = unit @ rng.standard_normal((vectors.shape[1], AXES))
        # Almost all of a unit vector's projections lie within 4 of 0.
        shifted = (spread + 4 + rng.uniform(0, 2, AXES)) / 10
        places.append(hilbert(np.clip(shifted * (1 << BITS), 0, (1 << BITS) - 1)))
    return np.column_stack(places)


def blocks_at(places: np.ndarray, ties: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The block of each place on a curve that is cut at ``cuts`` (ascending).
    A place at which the curve is cut several times has as many blocks, and
    ``ties`` (random numbers) deal its entries over them."""
    left, right = (np.searchsorted(cuts, places, side=side) for side in ("left", "right"))
    return right - ties % np.maximum(right - left, 1)


def windows(cuts: np.ndarray, blocks: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last block that a query in each block meets: ``reach`` to
    either side, and then all blocks of the places where that ends.  Blocks lie
    in a ring, so numbers may be under 0 or from ``blocks`` on."""
    first, last = np.arange(blocks), np.arange(blocks)
    first[1:len(cuts) + 1] = np.searchsorted(cuts, cuts, side="left") + 1
    last[1:len(cuts) + 1] = np.searchsorted(cuts, cuts, side="right")
    low, high = np.arange(blocks) - reach, np.arange(blocks) + reach
    return low - low % blocks + first[low % blocks], high - high % blocks + last[high % blocks]


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest columns of every row; of equal ones the first."""
    least = np.partition(scores, -k, axis=1)[:, -k:][:, :1]
    above, level = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | (level & (np.cumsum(level, axis=1) <= room)))[1].reshape(-1, k)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not 0."""
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda v: v != 0), F.lit(False))


def inner_product(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, curves: int = 6, window: float = 0.4,
            block_rows: int = 8192, least_blocks: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of each
    row that ``queries`` selects, ties to the smaller id.

    ``vectors`` has vec_id and embedding.  ``window`` is the share of each
    curve that a query looks at.  Rows with unusable vectors take no part;
    vectors of other lengths than the query's are not compared with it."""
    rows = stored(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                  .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asked")),
                  "near-rows")
    # One entry for equal vectors, with the smallest ids that any list can need.
    first = Window.partitionBy("vector").orderBy("vec_id")
    ids = (rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
           .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    asked = rows.where("asked").select("vector").distinct().withColumn("asked", F.lit(True))

    @F.arrow_udf("array<bigint>")
    def places(column: pa.Array) -> pa.Array:
        found = np.zeros((len(column), curves), np.int64)
        lengths = np.diff(column.offsets.to_numpy())
        flat = column.flatten().to_numpy()
        ends = np.cumsum(lengths)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            found[own] = curve_places(flat[(ends[own] - length)[:, None] + np.arange(length)], curves)
        return pa.ListArray.from_arrays(np.arange(0, curves * len(column) + 1, curves, np.int32), found.ravel())

    entries = stored(ids.join(asked, "vector", "left")
                     .select(F.col("ids")[0].alias("entry"), "ids", "vector", F.coalesce("asked", F.lit(False)).alias("asked"),
                             places("vector").alias("places")), "near-entries")
    total = entries.count()
    blocks = max(least_blocks, math.ceil(total / block_rows))
    reach = math.ceil((window * blocks - 1) / 2)
    # Where each curve is cut: one short list per curve.
    shares = [i / blocks for i in range(1, blocks)]
    cuts = entries.agg(F.array(*[F.percentile_approx(F.col("places")[c], shares, 100 * blocks) for c in range(curves)])).first()[0]
    cuts = [np.array(c or [], np.int64) for c in cuts or [[]] * curves]
    reached = [windows(cut, blocks, reach) for cut in cuts]

    @F.arrow_udf("array<struct<own:int,first:int,last:int>>")
    def block_of(column: pa.Array, ties: pa.Array) -> pa.Array:
        found, ties = column.flatten().to_numpy().reshape(-1, curves), ties.to_numpy()
        own = np.column_stack([blocks_at(found[:, c], ties, cut) for c, cut in enumerate(cuts)])
        ends = [np.column_stack([reached[c][end][own[:, c]] for c in range(curves)]) for end in (0, 1)]
        told = pa.StructArray.from_arrays([pa.array(x.ravel().astype(np.int32)) for x in (own, *ends)], ["own", "first", "last"])
        return pa.ListArray.from_arrays(np.arange(0, own.size + 1, curves, np.int32), told)

    placed = entries.withColumn("blocks", block_of("places", F.xxhash64("entry", F.lit(3))))
    held = (placed.select("entry", "vector", F.posexplode("blocks").alias("curve", "at"))
            .select("entry", "vector", "curve", F.col("at.own").alias("block")))
    # Curves are taken as rings, so that windows at their ends are as wide.
    # Queries come in parts, so that no task holds all that meet a block.
    parts = math.ceil(total * window / block_rows / 4) or 1
    seekers = (placed.where("asked").select("entry", "vector", F.posexplode("blocks").alias("curve", "at"))
               .select("entry", "vector", "curve", F.explode(F.sequence("at.first", "at.last")).alias("met"))
               .select("entry", "vector", "curve", F.pmod("met", F.lit(blocks)).alias("block"),
                       F.pmod(F.xxhash64("entry"), F.lit(parts)).cast("int").alias("part")).distinct())
    held = held.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def meet(asking: pa.Table, block: pa.Table) -> pa.Table:
        found = {"query": [], "entries": [], "scores": []}
        block = block.sort_by("entry")  # so that the smaller id wins a tie
        q, v = (t.column("vector").combine_chunks() for t in (asking, block))
        names = block.column("entry").to_numpy()
        q_lengths, v_lengths = (np.diff(x.offsets.to_numpy()) if len(x) else np.empty(0, int) for x in (q, v))
        for length in np.intersect1d(q_lengths, v_lengths):
            a, b = np.flatnonzero(q_lengths == length), np.flatnonzero(v_lengths == length)
            left, right = (x.take(pa.array(i)).flatten().to_numpy().reshape(-1, length) for x, i in ((q, a), (v, b)))
            for start in range(0, len(a), 512):
                scores = left[start:start + 512] @ right.T
                few = min(k + 1, len(b))
                best = best_columns(scores, few)
                found["query"] += asking.column("entry").take(pa.array(a[start:start + 512])).to_pylist()
                found["entries"] += list(names[b][best])
                found["scores"] += list(np.take_along_axis(scores, best, axis=1))
        return pa.table({"query": pa.array(found["query"], pa.int64()),
                         "entries": pa.array(found["entries"], pa.list_(pa.int64())),
                         "scores": pa.array(found["scores"], pa.list_(pa.float64()))})

    met = (seekers.groupBy("curve", "block", "part").cogroup(held.groupBy("curve", "block", "part"))
           .applyInArrow(meet, "query bigint, entries array<bigint>, scores array<double>"))
    merged = (met.select("query", F.explode(F.arrays_zip("entries", "scores")).alias("m"))
              .groupBy("query", F.col("m.entries").alias("entry")).agg(F.max("m.scores").alias("about")))
    best = Window.partitionBy("query").orderBy(F.col("about").desc(), "entry")
    few = merged.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).select("query", "entry")
    own = entries.select(F.col("entry").alias("query"), F.col("vector").alias("of"))
    scored = (few.join(own, "query").join(entries.select("entry", "ids", "vector"), "entry")
              .select("query", F.explode("ids").alias("vec_id"), inner_product(F.col("of"), F.col("vector")).alias("score")))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    lists = (scored.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
             .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found")))
    # Every row that asks gets its vector's list without itself.
    names = entries.where("asked").select("vector", F.col("entry").alias("query"))
    each = rows.where("asked").select(F.col("vec_id").alias("query_id"), "vector").join(names, "vector").join(lists, "query")
    others = F.slice(F.filter("found", lambda m: m["vec_id"] != F.col("query_id")), 1, k)
    return (each.select("query_id", F.posexplode(others).alias("at", "m"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "m.vec_id", "m.score"))
