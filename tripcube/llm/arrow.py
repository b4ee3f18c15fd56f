"""Helpers for tasks that work on whole texts as Arrow batches.

Texts are read straight from an Arrow array's UTF-8 buffer, so that numpy
handles a slice of many documents at once without making Python strings.
Slices hold a few megabytes of text whatever the batch holds; only a single
text longer than that makes a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` end to end and each text's bounds in them
    (n + 1 offsets from 0).  A null counts as an empty text."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows that hold at most ``limit`` bytes, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, stop
        start = stop


def by_slices(work: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """``work`` over one slice of ``texts`` after another, joined again."""
    parts = [work(texts[a:b]) for a, b in slices(texts)] or [work(texts)]
    return pa.concat_arrays(parts)


def ragged(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list array: row i holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
