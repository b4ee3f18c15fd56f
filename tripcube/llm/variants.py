"""Spelling variants: words that differ by one letter, and the form they
probably stand for.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  That is so exactly if their common beginning and their common
end together reach the longer word's length less one.  Words are compared in
dense tiles: all words of a tile stand in a matrix of code points, padded to one
length, and whole columns are compared at a time.

A pair shares the first half of the longer word or the rest of it, so only words
that share such a part meet.  A part that very many words share is dealt over
tiles of bounded size, and every two of its tiles meet in a task of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.session import stored

#: Runs of Latin letters, accented ones included.
RUN = "([A-Za-z\\u00C0-\\u00FF]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rows that one task compares, about.
DEAL_ROWS = 16384


def lowered(word: Column) -> Column:
    """``word`` with A to Z in lower case and all else as it is."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def running_words(docs: DataFrame) -> DataFrame:
    """A row (doc_id, word) for every word of every text; null and empty texts
    have none."""
    return (docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(1))).alias("word"))
            .withColumn("word", lowered(F.col("word"))))


def frequent_words(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): distinct words that are long and frequent enough, counted."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every row of ``a`` with every row of
    ``b`` (code points, padded with 0 in ``a`` and 1 in ``b``)."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros(same.shape, np.int32)
    for x, y in zip(a.T, b.T):
        same &= x[:, None] == y
        if not same.any():
            break
        length += same
    return length


def padded(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int, pad: int) -> np.ndarray:
    """Words as rows of ``width`` code points, filled up with ``pad``."""
    at = np.arange(width)
    inside = at < lengths[:, None]
    return np.where(inside, points[np.where(inside, starts[:, None] + at, 0)], pad)


def near_pairs(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray, others: np.ndarray,
               longer: int, start_shared: bool, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``rows`` with ``others`` (both numbers of words) that are one
    edit apart and whose longer word has ``longer`` code points.  They share
    its first half if ``start_shared``; else those that do are left out."""
    backward, ends = points[::-1], len(points) - starts - lengths
    right = padded(points, starts[others], lengths[others], longer, 1)
    mirrored = padded(backward, ends[others], lengths[others], longer, 1)
    found = []
    for i in range(0, len(rows), step):
        some = rows[i:i + step]
        start = common_start(padded(points, starts[some], lengths[some], longer, 0), right)
        end = common_start(padded(backward, ends[some], lengths[some], longer, 0), mirrored)
        width = np.maximum(lengths[some][:, None], lengths[others])
        near = (start + end >= longer - 1) & (width == longer) & ((start >= longer // 2) == start_shared)
        near &= (start < longer)  # a word is not its own neighbour
        a, b = np.nonzero(near)
        found.append((some[a], others[b]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def compared(tile: pa.Table) -> pa.Table:
    """All near pairs of a task's tiles, as (word, near, near_n) both ways."""
    words = tile.column("word").combine_chunks()
    strings = words.to_pylist()
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    starts = np.cumsum(lengths) - lengths
    group, longer, side, own, low, high = (
        tile.column(c).to_numpy() for c in ("part", "longer", "side", "own", "low", "high"))
    order = np.argsort(group, kind="stable")
    bounds = np.r_[0, np.flatnonzero(np.diff(group[order])) + 1, len(order)] if len(order) else np.zeros(1, int)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a < 2:
            continue
        rows = order[a:b]
        first = rows[0]
        if low[first] == high[first]:
            one, two = near_pairs(points, starts, lengths, rows, rows, int(longer[first]), side[first] == 0)
            one, two = one[one < two], two[one < two]
        else:
            one, two = near_pairs(points, starts, lengths, rows[own[rows] == low[first]], rows[own[rows] == high[first]],
                                  int(longer[first]), side[first] == 0) if len(set(own[rows])) == 2 else (left[0], right[0])
        left += [one, two]
        right += [two, one]
    a, b = np.concatenate(left), np.concatenate(right)
    return pa.table({"word": words.take(pa.array(a)), "near": words.take(pa.array(b)),
                     "near_n": tile.column("n").combine_chunks().take(pa.array(b))})


def near_words(words: DataFrame, tile_rows: int = 1024) -> DataFrame:
    """(word, near, near_n) for every two of the distinct ``words`` (word, n)
    that are one edit apart, in both directions."""
    length = F.length("word")
    ways = [F.struct((length + more).alias("longer"), F.lit(side).alias("side")) for more in (0, 1) for side in (0, 1)]
    half = F.floor(F.col("w.longer") / 2).cast("int")
    shared = F.when(F.col("w.side") == 0, F.substring("word", F.lit(1), half)).otherwise(
        F.right("word", F.col("w.longer") - half))
    parts = (words.select("word", "n", F.explode(F.array(*ways)).alias("w"))
             .select("word", "n", "w.*", F.xxhash64("w.longer", "w.side", shared).alias("part")))
    crowded = (parts.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > tile_rows)
               .select("part", F.ceil(F.col("rows") / tile_rows).cast("int").alias("tiles")))
    tiles = F.coalesce("tiles", F.lit(1))
    deals = max(1, math.ceil(4 * words.count() / DEAL_ROWS))
    dealt = (parts.join(crowded, "part", "left")
             .select("word", "n", "part", "longer", "side", F.pmod(F.xxhash64("word"), tiles).cast("int").alias("own"),
                     F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
             .select("word", "n", "longer", "side", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "part")
             .withColumn("part", F.xxhash64("part", "low", "high"))
             .withColumn("deal", F.pmod("part", F.lit(deals)).cast("int")))
    return dealt.groupBy("deal").applyInArrow(compared, "word string, near string, near_n bigint")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): the last word that following forms
    leads to.  Every pass doubles how far a row has come."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = stored(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "variant-roots")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with its near words and the form it stands for.

    ``words`` has a row for each running word.  The form is the most frequent
    near word (ties: the smallest by code points) if it occurs at least
    ``ratio`` times as often, else null.  Returns word, form, root (where
    following forms ends; the word itself without one), n, n_near and form_n."""
    kept = stored(frequent_words(words.where(F.col("word").isNotNull()), least_length, least_count), "variant-words")
    around = near_words(kept).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likelier = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(kept.join(around, "word", "left").select(
        "word", F.when(likelier, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likelier, -F.col("best.less")).alias("form_n")), "variant-forms")
    last = roots(formed.where(F.col("form").isNotNull()))
    return formed.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
