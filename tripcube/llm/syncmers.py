"""Document fingerprints from closed syncmers.

A run of K bytes is an anchor if, among the runs of S bytes inside it, the one
with the smallest hash stands first or last.  That depends on nothing outside
the run, so two texts that share a passage share its anchors, wherever the
passage stands.  A fingerprint lists the ``KEPT`` anchors with the smallest
hashes in the order in which they first occur.  Comparing two estimates how
much the texts have in common, counting only anchors that follow each other in
both.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcube.llm.arrow import by_slices, utf8

K, S = 16, 9
KEPT = 128


def covered(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` over every window of ``width`` values, from windows of half
    the width; the last step may let two windows overlap."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = join(values[:-step], values[step:])
        size += step
    return values


def _combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * np.uint32(0x9E3779B1)) ^ (b + np.uint32(0x7F4A7C15))
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return x ^ (x >> np.uint32(13))


def anchors(data: np.ndarray, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers in a run of bytes."""
    if len(data) < k:
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    inner = covered(data.astype(np.uint32), s, _combined)
    least = covered(inner, k - s + 1, np.minimum)
    at = np.flatnonzero((inner[:len(least)] == least) | (inner[k - s:] == least))
    return at, _combined(inner[at], inner[at + k - s])


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text: 8 hexadecimal digits an anchor.  A text
    too short for anchors is one itself; a null or empty one has none."""
    data, bounds = utf8(texts)
    at, hashes = anchors(data)
    # A position counts for a text if its whole run lies inside.
    first = np.searchsorted(at, bounds[:-1])
    last = np.searchsorted(at, np.maximum(bounds[1:] - K + 1, bounds[:-1]))
    made = []
    for i, (a, b) in enumerate(zip(first, last)):
        if a < b:
            kept, where = np.unique(hashes[a:b], return_index=True)
            made.append(kept[:KEPT][np.argsort(where[:KEPT])].astype(">u4").tobytes().hex())
        else:
            text = data[bounds[i]:bounds[i + 1]].tobytes()
            made.append(f"{zlib.crc32(text):08x}" if text else "")
    return pa.array(made, pa.string())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as a string; equal texts have equal ones."""
    made = F.arrow_udf(lambda texts: by_slices(fingerprints, texts), "string")
    return made(text)


def likeness_of(a: str, b: str) -> float:
    """How much two fingerprints have in common, 0 to 1: anchors that stand in
    the same order in both, against all below the larger hash that both cover."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s), ">u4") for s in (a, b))
    limit = min([int(v.max()) for v in (x, y) if len(v) == KEPT], default=1 << 32)
    x, y = x[x <= limit], y[y <= limit]
    shared, _, places = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    order = places[np.argsort(np.argsort(x)[np.searchsorted(np.sort(x), shared)])]
    tails: list[int] = []  # the longest run that rises in both
    for place in order.tolist():
        i = bisect_left(tails, place)
        tails[i:i + 1] = [place]
    return len(tails) / (len(x) + len(y) - len(shared))


def likeness(a: Column, b: Column) -> Column:
    """:func:`likeness_of` for two columns of fingerprints; null counts as the
    fingerprint of an empty text."""
    compared = F.arrow_udf(lambda x, y: pa.array(
        [likeness_of(p or "", q or "") for p, q in zip(x.to_pylist(), y.to_pylist())], pa.float64()), "double")
    return compared(a, b)
