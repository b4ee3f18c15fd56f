"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is bound from
its letters' vectors, each rotated by its place; a text is the bundle (sum) of
its trigrams, and a language the bundle of its training texts, each of length
one.  The language whose profile has the largest cosine with a text wins.

Letters count without case; whatever stands between words is one gap.  Profiles
are learned from a bounded sample (``sample_docs``) of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.llm.arrow import slices

DIMENSIONS = 512
UNKNOWN = "und"
#: Letters have 127 vectors: a to z their own, others by code point modulo 101.
SLOTS = 128
LETTERS = np.random.default_rng(23).choice(np.array([-1, 1], np.float32), (SLOTS, DIMENSIONS))


@lru_cache(1)
def letter_slots() -> np.ndarray:
    """The slot of every code point's letter; 0 for what is no letter."""
    slots = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if (c := chr(point)).isalpha():
            low = ord(c.lower()[0])
            slots[point] = low - 96 if 97 <= low < 123 else 27 + low % 101
    return slots


def text_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bundle of each text's trigrams, scaled to length one, and whether
    the text has a letter at all."""
    strings = pc.fill_null(texts, "").to_pylist()
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    points = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters, row = letter_slots()[points], np.repeat(np.arange(len(strings)), lengths)
    lettered = np.bincount(row[letters > 0], minlength=len(strings)) > 0
    # One gap between words, and one before and after each text.
    kept = letters > 0
    kept[1:] |= (letters[:-1] > 0) & (row[1:] == row[:-1])
    letters, row = letters[kept], row[kept]
    ends = np.flatnonzero(np.r_[row[1:] != row[:-1], True]) + 1 if len(row) else np.empty(0, int)
    starts = np.r_[0, ends[:-1]] if len(row) else ends
    padded = np.insert(letters, np.r_[starts, ends], 0)
    row = np.insert(row, np.r_[starts, ends], np.r_[row[starts], row[ends - 1]] if len(row) else ends)
    if len(padded) < 3:
        return np.zeros((len(strings), DIMENSIONS), np.float32), lettered
    grams = (padded[:-2] << 14 | padded[1:-1] << 7 | padded[2:])[row[:-2] == row[2:]]
    row = row[:-2][row[:-2] == row[2:]]
    bounds = np.searchsorted(row, np.arange(len(strings) + 1))
    seen = np.flatnonzero(np.bincount(grams, minlength=1 << 21))
    bound = (np.roll(LETTERS, 2, axis=1)[seen >> 14] * np.roll(LETTERS, 1, axis=1)[seen >> 7 & 127] * LETTERS[seen & 127])
    place = np.zeros(1 << 21, np.int32)
    place[seen] = np.arange(len(seen))
    grams = place[grams]
    vectors = np.zeros((len(strings), DIMENSIONS), np.float32)
    for i in np.flatnonzero(np.diff(bounds)):
        own, counts = np.unique(grams[bounds[i]:bounds[i + 1]], return_counts=True)
        vectors[i] = counts.astype(np.float32) @ bound[own]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), lettered


@dataclass(frozen=True)
class LanguageModel:
    names: tuple[str, ...]
    profiles: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        vectors, lettered = text_vectors(texts)
        if not self.names:
            lettered[:] = False
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
        else:
            cosines = vectors @ self.profiles.T
            best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)
        names = [self.names[i] if known else UNKNOWN for i, known in zip(best, lettered)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0), pa.float64())],
                                          ["lang_pred", "score"])


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, by its id's CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def train(docs: DataFrame, sample_docs: int = 20_000, seed: int = 4) -> LanguageModel:
    """Learn a profile for every ``lang`` among about ``sample_docs`` of the
    documents that have one and are not held out, or among all of them if
    there are no more."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    share = min(1.0, sample_docs / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)))

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for a, b in slices(batch.column("text")):
                vectors, _ = text_vectors(batch.column("text")[a:b])
                for lang in set(langs[a:b]):
                    sums[lang] = sums.get(lang, 0) + vectors[langs[a:b] == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                                              pa.array(total)], ["lang", "place", "value"])

    sums = (sample.select("lang", "text").mapInArrow(bundled, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("profile"))
            .select("lang", "profile.value").orderBy("lang").collect())  # one row a language
    profiles = np.array([r["value"] for r in sums], np.float32).reshape(len(sums), DIMENSIONS)
    return LanguageModel(tuple(r["lang"] for r in sums),
                         profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9))


def language(model: LanguageModel, text: Column) -> Column:
    """(lang_pred, score) of a text: a learned language and the cosine with
    its profile, 0 to 1.  Null texts and texts without a letter get ``und``
    and 0."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([model.predict(texts[a:b]) for a, b in slices(texts)] or [model.predict(texts)])

    return predicted(text)
