"""Similarity join of documents on word shingles under many token orders.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  Every order is a random ranking of all shingles.  Two
sets with similarity s have the same first shingle under an order with
probability s, so a candidate pair has to share the first shingle under each
of ``ORDERS_PER_FILTER`` orders at once: the intersection of those filters is
one join key.  So many independent filters are tried that a pair at the
threshold misses all of them with probability ``MISS`` at most.  What shares a
key is compared by short sketches inside the join, and what passes is verified
on the full sets.

Equal sets are joined into one class before anything else.  Near copies meet
the most copied document of their key, which finds large groups with one
comparison a document; after that only documents of different components are compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.llm.arrow import ragged, slices, utf8
from tripcube.llm.components import components
from tripcube.session import stored

ORDERS_PER_FILTER = 4
MISS = 1e-9
#: Two bits of the first shingle under each of 128 orders make a sketch.
SKETCH_WORDS = 4
PART_ROWS = 100
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
MIX = np.uint64(0xBF58476D1CE4E5B9)
PLACE = np.uint64(0x9E3779B97F4A7C15)


def filters_for(threshold: float) -> int:
    """Filters after which a pair at the threshold is missed by ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - threshold ** ORDERS_PER_FILTER))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit hashed shingles of every text, ascending, and each
    text's bounds in them.  Words are runs of non-white-space, A-Z lowered; a
    text with fewer words than ``size`` is one shingle, an empty one none."""
    data, bounds = utf8(texts)
    space = SPACE[data]
    first = np.ones(len(data), bool)
    first[1:] = space[:-1]
    first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(first & ~space)
    rows = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    # Each byte weighted by a random function of its place in the word.
    place = np.arange(len(data), dtype=np.int64)
    lengths = np.diff(np.r_[starts, len(data)])
    place[starts[0]:] -= np.repeat(starts, lengths)
    weight = _mixed((place.astype(np.uint64) + np.uint64(1)) * PLACE) | np.uint64(1)
    weight *= LOWER[data].astype(np.uint64) + np.uint64(1)
    weight[space] = 0
    words = _mixed(np.add.reduceat(weight, starts))
    counts = np.diff(rows)
    ends = np.repeat(rows[1:], counts)
    hashed = words.copy()
    for n in range(1, size):
        later = np.zeros_like(words)
        later[:-n or None] = words[n:]
        inside = np.arange(len(words)) + n < ends
        hashed = np.where(inside, hashed * PLACE + later, hashed)
    # A shingle starts where enough words follow, or at a short text's start.
    whole = np.arange(len(words)) + size <= ends
    whole[rows[:-1][(counts > 0) & (counts < size)]] = True
    row = np.repeat(np.arange(len(counts)), counts)[whole]
    hashed = _mixed(hashed[whole])
    order = np.lexsort((hashed, row))
    row, hashed = row[order], hashed[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashed[1:] != hashed[:-1])
    return hashed[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def sketches(texts: pa.Array, size: int, filters: int) -> pa.Array:
    """For every text: its number of shingles, a 128-bit hash of their set,
    one key per filter, and the sketch."""
    found, at = shingles(texts, size)
    counts = np.diff(at)
    some = np.flatnonzero(counts)
    starts = at[:-1][some]
    orders = max(filters * ORDERS_PER_FILTER, 32 * SKETCH_WORDS)
    factors = np.random.default_rng(11).integers(0, 2**63, (orders, 2), dtype=np.uint64)
    keys = np.zeros((len(some), filters), np.uint64)
    sketch = np.zeros((len(some), SKETCH_WORDS), np.uint64)
    digest = np.zeros((len(some), 2), np.uint64)
    if len(some):
        digest[:, 0] = np.add.reduceat(_mixed(found ^ PLACE), starts)
        digest[:, 1] = np.add.reduceat(_mixed(found + MIX), starts)
        for i, (a, b) in enumerate(factors):
            least = np.minimum.reduceat((found ^ b) * (a | np.uint64(1)), starts)
            least = _mixed(least)
            if i < filters * ORDERS_PER_FILTER:
                f = i // ORDERS_PER_FILTER
                keys[:, f] = _mixed(keys[:, f] * PLACE + least + np.uint64(f))
            if i < 32 * SKETCH_WORDS:
                sketch[:, i // 32] |= (least & np.uint64(3)) << np.uint64(2 * (i % 32))
    held = np.zeros((len(counts), 2), np.uint64)
    held[some] = digest
    full_bounds = np.r_[0, np.cumsum((counts > 0) * filters)]
    sketch_bounds = np.r_[0, np.cumsum((counts > 0) * SKETCH_WORDS)]
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(held[:, 0].view(np.int64)), pa.array(held[:, 1].view(np.int64)),
         ragged(keys.ravel().view(np.int64), full_bounds, pa.int64()),
         ragged(sketch.ravel().view(np.int64), sketch_bounds, pa.int64())],
        ["n", "set_a", "set_b", "keys", "sketch"])


@dataclass(frozen=True)
class Rule:
    """What counts as similar: shingles of ``size`` words and a Jaccard
    similarity of at least ``percent`` hundredths."""

    size: int = 5
    percent: int = 80

    @property
    def threshold(self) -> float:
        return self.percent / 100


def _alike(rule: Rule, a: str, b: str) -> Column:
    """Whether sketches agree in so many of 128 places that the sets may reach
    the threshold: six standard deviations below what is expected there."""
    places = 32 * SKETCH_WORDS
    same = rule.threshold + (1 - rule.threshold) / 4
    least = math.floor(places * same - 6 * math.sqrt(places * same * (1 - same)))
    odd = F.lit(0x5555555555555555)
    differ = F.lit(0)
    for i in range(SKETCH_WORDS):
        x = F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])
        differ = differ + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(odd))
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (differ <= places - least) & (100 * F.least(n, m) >= rule.percent * F.greatest(n, m))


def _similar(rule: Rule, a: Column, b: Column) -> Column:
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= rule.percent * (F.size(a) + F.size(b) - both)


def _verified(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_similar(rule, F.col("of_a"), F.col("of_b"))).select("a", "b"))


def similar_classes(docs: DataFrame, rule: Rule = Rule(), id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``,
    the smallest id that links reach (itself included).

    Null and empty texts have no shingles and link with nothing.  Rows that
    share an id are one document with several texts: a link of any of them
    counts.  A null id keeps a null component."""
    filters = filters_for(rule.threshold)

    @F.arrow_udf("struct<n:bigint,set_a:bigint,set_b:bigint,keys:array<bigint>,sketch:array<bigint>>")
    def sketched(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketches(texts[a:b], rule.size, filters) for a, b in slices(texts)]
                                or [sketches(texts, rule.size, filters)])

    @F.arrow_udf("array<bigint>")
    def whole_sets(texts: pa.Array) -> pa.Array:
        def one(part):
            found, at = shingles(part, rule.size)
            return ragged(found.view(np.int64), at, pa.int64())
        return pa.concat_arrays([one(texts[a:b]) for a, b in slices(texts)] or [one(texts)])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    drawn = stored(rows.select("id", sketched("text").alias("s")).select("id", "s.*"), "similar-sketches")
    # One node per distinct set, named by its smallest id.
    equal = ["n", "set_a", "set_b"]
    nodes = stored(drawn.where((F.col("n") > 0) & F.col("id").isNotNull()).groupBy(*equal).agg(
        F.min(F.struct("id", "keys", "sketch")).alias("least"), F.count(F.lit(1)).alias("copies"))
        .select(F.col("least.id").alias("node"), *equal, "copies", "least.keys", "least.sketch"), "similar-nodes")
    entries = nodes.select(F.explode("keys").alias("key"), F.struct(
        (-F.col("copies")).alias("order"), "node", "n", "sketch").alias("doc"))
    # Keys that two nodes share, each with the text that most rows have: near
    # copies are more like what they were made from than like each other.
    shared = stored(entries.groupBy("key").agg(F.min("doc").alias("head"), F.count(F.lit(1)).alias("members"))
                    .where("members > 1").drop("members"), "similar-keys")
    met = stored(entries.join(shared, "key"), "similar-met")
    texts_of = met.select("doc.node").distinct()
    sets = stored(rows.join(texts_of.withColumnRenamed("node", "id"), "id", "left_semi")
                  .select(F.col("id").alias("node"), whole_sets("text").alias("shingles")), "similar-sets")
    pair = [F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")]
    starred = (met.select(F.col("head").alias("x"), F.col("doc").alias("y"))
               .where((F.col("x.node") != F.col("y.node")) & _alike(rule, "x", "y")).select(*pair).distinct())
    links = stored(_verified(starred, sets, rule), "similar-links")
    group = components(links, "similar-groups")
    # What is left: pairs of different groups that met the same head.  Each has
    # a document outside that head's largest group.
    grouped = stored(met.select(F.col("head.node").alias("head"), "doc").distinct()
                     .withColumn("node", F.col("doc.node")).join(group, "node", "left")
                     .select("head", "node", "doc", F.coalesce("component", "node").alias("group")), "similar-grouped")
    main = (grouped.groupBy("head", "group").agg(F.count(F.lit(1)).alias("members"))
            .groupBy("head").agg(F.max(F.struct("members", "group")).alias("main"), F.count(F.lit(1)).alias("groups"))
            .where("groups > 1").select("head", F.col("main.group").alias("main")))
    outside = grouped.join(main, "head").where("group != main")
    near = (F.col("x.head") == F.col("y.head")) & (F.col("x.group") != F.col("y.group")) & _alike(rule, "x.doc", "y.doc")
    # Full sets go only to documents whose sketch is near that of another, and
    # the join itself compares them, so that nothing but links comes out.
    outer = stored(outside.alias("x").join(grouped.alias("y"), near, "left_semi"), "similar-outer")
    inner = stored(grouped.alias("x").join(outer.alias("y"), near, "left_semi"), "similar-inner")
    # A head's documents outside are dealt to parts of about PART_ROWS, each of
    # which meets all the others.
    parts = stored(outer.groupBy("head").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts")), "similar-parts")
    x = (outer.join(parts, "head").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
         .join(sets, "node").alias("x"))
    y = (inner.join(parts, "head").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
         .join(sets, "node").alias("y"))
    once = (F.col("y.group") == F.col("x.main")) | (F.col("x.node") < F.col("y.node"))
    more = stored(x.join(y, near & (F.col("x.part") == F.col("y.part")) & once & _similar(rule, F.col("x.shingles"), F.col("y.shingles")))
                  .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "similar-rest")
    # Rows with the same set, or the same id, belong together as well.
    same = (drawn.where(F.col("n") > 0).join(nodes.select("node", *equal), equal)
            .select(F.col("node").alias("a"), F.col("id").alias("b")).where("a != b"))
    found = components(links.union(more).union(same), "similar-components")
    return (drawn.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"))
            .join(found.withColumnRenamed("node", id_column), id_column, "left")
            .select(id_column, "n_shingles", F.coalesce("component", id_column).alias("component_id")))
