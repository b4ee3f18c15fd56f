"""Pack tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full ones and a rest.  How the
pieces share sequences is a cutting-stock problem: a linear program over
patterns (how many pieces of each length class go into one sequence), with
columns priced by a knapsack dynamic program.  It sees only the histogram of
length classes, of fixed size, whatever the number of documents.  Whole
pattern counts then turn a piece's rank within its length class into its
sequence by arithmetic, so that every piece finds its place in its own task.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcube.llm.arrow import slices
from tripcube.llm.tokens import encoder
from tripcube.session import stored

SEQUENCE = 4096
#: Lengths are rounded up to 1/256 of a sequence to make classes.
CLASSES = 256
END_OF_DOCUMENT = 2

Pattern = np.ndarray  #: pieces of each class (index class - 1) in one sequence


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern by the knapsack recursion over room left."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = sizes <= space
        totals = np.where(fits, best[space - np.minimum(sizes, space)] + values, 0.0)
        i = int(totals.argmax())
        best[space] = best[space - 1]
        if totals[i] > best[space]:
            best[space], last[space] = totals[i], i
    pattern, space = np.zeros(len(sizes), int), room
    while space > 0:
        if last[space] < 0:
            space -= 1
            continue
        pattern[last[space]] += 1
        space -= sizes[last[space]]
    return float(best[room]), pattern


def cutting_plan(demand: np.ndarray, gap: float = 1e-4) -> list[tuple[Pattern, int]]:
    """Patterns and how often to use each, so that exactly ``demand`` pieces
    of every class are placed.

    Column generation stops when the dual bound shows the linear program
    within ``gap`` of its optimum.  Its counts are rounded down; what is left,
    fewer pieces than patterns hold, is placed largest first."""
    room = len(demand)
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    left = demand[sizes - 1].astype(int)
    columns = np.diag(room // sizes).astype(float)
    inverse, use = np.diag(1 / np.diag(columns)), left / np.diag(columns)
    for _ in range(50 * room):
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(np.maximum(prices, 0), sizes, room)
        if value <= 1 + gap:
            break
        enters = inverse @ pattern
        ratio = np.where(enters > 1e-9, use / np.where(enters > 1e-9, enters, 1), np.inf)
        out = int(ratio.argmin())
        use = np.maximum(use - ratio[out] * enters, 0)
        use[out] = ratio[out]
        columns[:, out] = pattern
        inverse[out] /= enters[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(enters[others], inverse[out])
    plan = []
    for pattern, times in zip(columns.T.astype(int), np.floor(use + 1e-6).astype(int)):
        times = min([times, *(left[pattern > 0] // pattern[pattern > 0])])
        if times > 0:
            plan.append((pattern, int(times)))
            left -= times * pattern
    while left.any():
        space, pattern = room, np.zeros(len(sizes), int)
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], space // sizes[i])
            space -= pattern[i] * sizes[i]
        times = int(min(left[pattern > 0] // pattern[pattern > 0]))
        plan.append((pattern, times))
        left -= times * pattern
    full = np.zeros((len(plan), room), int)
    full[:, sizes - 1] = [p for p, _ in plan]
    return [(row, times) for row, (_, times) in zip(full, plan)]


def token_pieces(text: Column, vocabulary: str, size: int = SEQUENCE, keep_ids: bool = False) -> Column:
    """A text's tokens in pieces of at most ``size``: an array of (start,
    length, doc_tokens, ids_crc32, ids); ``ids`` is null unless kept."""
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                      ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def cut(texts: pa.Array) -> pa.Array:
        ids, at = encoder(vocabulary).encode(texts, END_OF_DOCUMENT)
        counts = np.diff(at)
        pieces = -(-counts // size)
        doc = np.repeat(np.arange(len(counts)), pieces)
        bounds = np.r_[0, np.cumsum(pieces)]
        start = (np.arange(len(doc)) - bounds[doc]) * size
        length = np.minimum(counts[doc] - start, size)
        flat = ids.astype("<u4")
        checks = [zlib.crc32(flat[a:a + n]) for a, n in zip(at[doc] + start, length)]
        held = (pa.ListArray.from_arrays(pa.array(np.r_[at[doc] + start, at[-1]], pa.int32()), pa.array(flat.view(np.int32)))
                if keep_ids else pa.nulls(len(doc), pa.list_(pa.int32())))
        rows = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                           pa.array(counts[doc], pa.int64()), pa.array(checks, pa.int64()), held],
                                          fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)

    @F.arrow_udf("array<struct<start:bigint,length:bigint,doc_tokens:bigint,ids_crc32:bigint,ids:array<int>>>")
    def pieces(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([cut(texts[a:b]) for a, b in slices(texts)] or [cut(texts)])

    return pieces(text)


def assign_sequences(pieces: DataFrame, size: int = SEQUENCE, group_rows: int = 50_000) -> DataFrame:
    """``pieces`` (a stored table with ``piece``, unique, and ``length``, 1 to
    ``size``) as (piece, sequence_id, offset)."""
    spark, unit = pieces.sparkSession, -(-size // CLASSES)
    total = pieces.count()
    # Ranks are counted in groups, so that a length class of any size is
    # spread; a group's first rank follows from the sizes of those before it.
    groups = total // group_rows + 1
    sized = pieces.select("piece", "length", F.ceil(F.col("length") / unit).cast("int").alias("class"),
                          F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group"))
    counts = stored(sized.groupBy("class", "group").agg(F.count(F.lit(1)).alias("members")), "pack-counts")
    histogram = np.zeros(CLASSES, int)
    for row in counts.groupBy("class").agg(F.sum("members").alias("members")).collect():  # one row a class
        histogram[row["class"] - 1] = row["members"]
    places: dict[int, list] = {}
    taken, sequence = np.zeros(CLASSES, int), 0
    for pattern, times in cutting_plan(histogram):
        for c in np.flatnonzero(pattern):
            places.setdefault(int(c) + 1, []).append((int(taken[c]), sequence, int(pattern[c])))
            taken[c] += times * pattern[c]
        sequence += times
    place = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("rank", "sequence", "each")]))
    patterns = spark.createDataFrame(sorted(places.items()), T.StructType(
        [T.StructField("class", T.IntegerType()), T.StructField("places", place)]))
    earlier = Window.partitionBy("class").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("class", "group", F.coalesce(F.sum("members").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("class", "group").orderBy(F.col("length").desc(), "piece")
    rank = F.col("first") + F.row_number().over(within) - 1
    # One row for each of 256 classes at most: small enough to send everywhere.
    ranked = (sized.join(first, ["class", "group"]).withColumn("rank", rank).join(F.broadcast(patterns), "class")
              .withColumn("place", F.element_at(F.filter("places", lambda p: p["rank"] <= F.col("rank")), -1))
              .withColumn("sequence_id", F.col("place.sequence") + F.floor(
                  (F.col("rank") - F.col("place.rank")) / F.col("place.each"))))
    before = Window.partitionBy("sequence_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.select("piece", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Every piece of every row of ``docs`` with its place: doc_id, start,
    length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id and offset; with ``keep_ids`` also the ids.

    A document ends with token 2, which is all that a null or empty text has.
    Rows that repeat an id are packed as documents of their own."""
    cut = docs.select("doc_id", F.explode(token_pieces(F.col("text"), vocabulary, size, keep_ids)).alias("p"))
    pieces = stored(cut.select(F.monotonically_increasing_id().alias("piece"), "doc_id", "p.*"), "pack-pieces")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pieces.join(assign_sequences(pieces, size), "piece").select(*columns, *["ids"] * keep_ids)
