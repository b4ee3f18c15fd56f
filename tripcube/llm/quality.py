"""Document quality with naive Bayes support vectors.

A text is read as the forms of its words: letter case, digits and the
punctuation attached to them ("The" and "Ein," differ, "the" and "und" do
not), with a mark of its own for a word that repeats the one before.  N-grams
of 1 to 4 forms are indicators.  Each is scaled by its log-count ratio between
good and poor training texts, and a linear hinge-loss model over the scaled
indicators is fitted by dual coordinate descent.  Word forms rather than words
make one model serve every language.

Training uses a bounded sample of labelled rows (``sample_rows``); scoring
covers whole texts of all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.llm.arrow import by_slices, ragged, utf8

#: Indicators are hashed to this many bits.
BITS = 18
ORDERS = 4

# Byte classes: 0 white space, 1 lower case (and all non-ASCII), 2 upper case,
# 3 digit, and each punctuation byte as itself.
CLASSES = np.arange(256, dtype=np.uint8)
CLASSES[[9, 10, 11, 12, 13, 32]] = 0
CLASSES[97:123] = CLASSES[128:] = 1
CLASSES[65:91] = 2
CLASSES[48:58] = 3
#: A random number for each change from one class to the next.
CHANGES = np.random.default_rng(7).integers(1, 2**63, (256, 256), dtype=np.uint64)
REPEATED = np.uint64(0x5851F42D4C957F2D)
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_forms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for the form of every word, and each text's bounds in them."""
    classes = CLASSES[data]
    before = np.zeros_like(classes)
    before[1:] = classes[:-1]
    starts_text = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[starts_text] = 0
    starts = np.flatnonzero((classes != 0) & (before == 0))
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    forms = np.add.reduceat(np.where(classes != before, CHANGES[before, classes], np.uint64(0)), starts)
    # A word's bytes weighted by their place in it tell whether it repeats.
    place = np.arange(len(data), dtype=np.uint64)
    place -= np.repeat(place[starts], np.diff(np.r_[starts, len(data)])) if starts[0] == 0 else \
        np.r_[np.zeros(starts[0], np.uint64), np.repeat(place[starts], np.diff(np.r_[starts, len(data)]))]
    weighted = np.where(classes != 0, (data.astype(np.uint64) + np.uint64(1)) * (place * MIX | np.uint64(1)), np.uint64(0))
    words = np.add.reduceat(weighted, starts)
    rows = np.searchsorted(starts, bounds)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[rows[:-1][rows[:-1] < len(words)]] = False
    forms[same] = REPEATED
    return forms, rows


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of word forms of every text, and each
    text's bounds in them."""
    data, bounds = utf8(texts)
    forms, rows = word_forms(data, bounds)
    row = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
    grams, keys = np.zeros(len(forms), np.uint64), []
    for n in range(ORDERS):
        if len(forms) <= n:
            break
        grams = (grams[:len(forms) - n] * MIX + forms[n:]) * MIX
        grams ^= grams >> np.uint64(29)
        inside = row[:len(row) - n] == row[n:]
        keys.append((row[n:] << np.uint64(BITS) | grams >> np.uint64(64 - BITS))[inside])
    found = np.unique(np.concatenate(keys)) if keys else np.empty(0, np.uint64)
    at = np.searchsorted(found, np.arange(len(rows), dtype=np.uint64) << np.uint64(BITS))
    return (found & np.uint64((1 << BITS) - 1)).astype(np.int32), at


@dataclass(frozen=True)
class QualityModel:
    """Weights per indicator; ``slope`` and ``shift`` turn margins into
    probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, found: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.r_[0.0, np.cumsum(self.weights[found], dtype=np.float64)]
        return (sums[at[1:]] - sums[at[:-1]]) / np.sqrt(np.maximum(np.diff(at), 1)) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*indicators(texts)) + self.shift, -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 20,
        smoothing: float = 1.0, seed: int = 1) -> QualityModel:
    """Fit on indicator lists and labels (true: good).  With one class only,
    every text gets that class's smoothed share."""
    good, n = int(labels.sum()), len(labels)
    if good in (0, n):
        return QualityModel(np.zeros(1 << BITS), 0.0, 0.0, float(np.log((good + 1) / (n - good + 1))))
    counts = np.full((2, 1 << BITS), smoothing)
    for found, label in zip(rows, labels):
        counts[int(label), found] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    ratios = np.log(counts[1] / counts[0])
    y = np.where(labels, 1.0, -1.0)
    # Each class gets half of the total cost, as most labelled texts are good.
    caps = np.where(labels, cost * n / (2 * good), cost * n / (2 * (n - good)))
    scaled = [ratios[found] / np.sqrt(max(len(found), 1)) for found in rows]
    norms = np.array([x @ x + 1 for x in scaled])
    rng = np.random.default_rng(seed)

    def descend(which: np.ndarray) -> tuple[np.ndarray, float]:
        w, b, alpha = np.zeros(1 << BITS), 0.0, np.zeros(n)
        for _ in range(epochs):
            moved = 0.0
            for i in rng.permutation(which):
                gradient = y[i] * (w[rows[i]] @ scaled[i] + b) - 1
                new = min(max(alpha[i] - gradient / norms[i], 0.0), caps[i])
                if step := (new - alpha[i]) * y[i]:
                    w[rows[i]] += step * scaled[i]
                    b += step
                    moved = max(moved, abs(step))
                alpha[i] = new
            if moved < 1e-3:
                break
        return w, b

    # Margins of texts that a model has not seen calibrate the probabilities.
    fold, margins = rng.integers(0, 3, n), np.zeros(n)
    for k in range(3):
        w, b = descend(np.flatnonzero(fold != k))
        for i in np.flatnonzero(fold == k):
            margins[i] = w[rows[i]] @ scaled[i] + b
    slope, shift = calibrate(margins, labels)
    w, b = descend(np.arange(n))
    return QualityModel(w * ratios, b, slope, shift)


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Logistic regression of labels on margins by Newton steps, with the
    targets drawn in a little so that separable classes stay finite."""
    good, n = labels.sum(), len(labels)
    target = np.where(labels, (good + 1) / (good + 2), 1 / (n - good + 2))
    x = np.column_stack([margins, np.ones(n)])
    w = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p))
        w = w + np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return float(max(w[0], 0.0)), float(w[1])


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept from training, by its id's CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, seed: int = 3) -> QualityModel:
    """Fit on about ``sample_rows`` labelled documents outside the held-out
    fold, or on all of them if there are no more.  ``docs`` has doc_id and
    text, ``labels`` doc_id and quality (1 good, 0 poor); rows with a null id
    or label are passed over."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    total = known.count()
    if total > sample_rows:
        share = sample_rows / total
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)))
    # At most the sample, give or take chance: small enough to send everywhere.
    sample = F.broadcast(known.select("doc_id", F.col("quality").cast("int").alias("quality")))

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        def work(part):
            found, at = indicators(part)
            return ragged(found, at, pa.int32())

        return by_slices(work, texts)

    rows = (docs.select("doc_id", "text").join(sample, "doc_id")
            .select("quality", features("text").alias("found")).toArrow())
    lists = [np.asarray(x.values) for x in rows.column("found")]
    good = [x == 1 for x in rows.column("quality").to_pylist()]
    # In an order of their own, so that reruns fit the same model.
    order = sorted(range(len(lists)), key=lambda i: (len(lists[i]), good[i], lists[i].tobytes()))
    return fit([lists[i] for i in order], np.array([good[i] for i in order], bool))


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability (0 to 1) that a text is good.  A null counts as an
    empty text; texts without words share one score."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return by_slices(lambda part: pa.array(model.scores(part), pa.float64()), texts)

    return scored(text)
