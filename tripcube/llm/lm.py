"""Word probabilities by deleted interpolation.

A word's probability after another mixes three estimates: how often it follows
that word, how often it occurs at all, and an even share for every known word
and one unknown.  How far each is trusted depends on how often the preceding
word was seen, in steps of a power of two.  The weights are learned by
expectation-maximisation on documents that are left out of the counts meanwhile,
so that they fit texts which the counts don't know.

Counts cover the whole corpus and grow with it, so they never come together in
one place.  Texts are packed into blocks of about a million words.  A block asks for
the counts of its distinct words and pairs once, however often it has them, from
the shard that adds up each of them over all blocks.  A shard answers with numbers
in the order in which it was asked.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.llm.arrow import slices, utf8
from tripcube.session import stored

#: Words in a block, and words of the corpus for each shard of the counts.
BLOCK_WORDS, SHARD_WORDS = 1_000_000, 2_000_000
#: What documents are for: only scored, counted, or counted and used for weights.
SCORED, COUNTED, TUNING = 0, 1, 2
END = xxhash.xxh64_intdigest(b"")  # no word is empty

SPACE = np.isin(np.arange(256), [0x20, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)

PACKED = "block string, role int, doc_ids array<bigint>, lengths array<int>, words binary, names binary, n bigint"
ASKED = "level int, shard int, block string, role int, keys binary, counts binary"
REPLIES = "block string, role int, level int, shard int, known binary, rest binary, distinct bigint"
FOUND = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def shrunk(values: np.ndarray) -> bytes:
    return pa.Codec("zstd").compress(np.ascontiguousarray(values).tobytes(), asbytes=True)


def grown(data: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.Codec("zstd").decompress(data, n * np.dtype(kind).itemsize, asbytes=True), kind)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` end to end, A to Z lowered, and how many each
    text has.  White space is what ASCII calls so."""
    data, bounds = utf8(texts)
    if not len(data):
        return pa.array([], pa.binary()), np.zeros(len(texts), np.int64)
    space = SPACE[data]
    before, after = np.r_[True, space[:-1]], np.r_[space[1:], True]
    inner = bounds[1:-1]
    before[inner[inner < len(data)]] = True
    after[inner[inner > 0] - 1] = True
    starts, stops = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    offsets = np.r_[0, np.cumsum(stops - starts)].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[~space]])])
    return words, np.diff(np.searchsorted(starts, bounds))


class Block:
    """Documents of one role on their way into a block."""

    def __init__(self, role: int):
        self.role, self.words, self.lengths, self.ids, self.n = role, [], [], [], 0

    def add(self, ids: pa.Array, texts: pa.Array) -> None:
        words, lengths = words_of(texts)
        self.words.append(words)
        self.lengths.append(lengths)
        self.ids += ids.to_pylist()
        self.n += len(words) + len(lengths)

    def packed(self) -> pa.RecordBatch:
        """The block as a row: every word as its number in the block, with the
        end of each document as one more, and the hash of each number's word."""
        found = pa.concat_arrays(self.words).dictionary_encode()
        names = np.fromiter(map(xxhash.xxh64_intdigest, found.dictionary.to_pylist()), np.uint64, len(found.dictionary))
        lengths = np.concatenate(self.lengths)
        words = np.insert(found.indices.to_numpy(), np.cumsum(lengths), len(names))
        return pa.RecordBatch.from_arrays([
            pa.array([uuid.uuid4().hex]), pa.array([self.role], pa.int32()), pa.array([self.ids], pa.list_(pa.int64())),
            pa.array([(lengths + 1).astype(np.int32)]), pa.array([shrunk(words.astype(np.int32))], pa.binary()),
            pa.array([np.r_[names, np.uint64(END)].tobytes()], pa.binary()), pa.array([len(words)], pa.int64())],
            ["block", "role", "doc_ids", "lengths", "words", "names", "n"])


def packed_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, role, text) in blocks, documents of a role together."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks = {role: Block(role) for role in (SCORED, COUNTED, TUNING)}
        for batch in batches:
            for role in open_blocks:
                own = pa.array(np.flatnonzero(batch.column("role").to_numpy() == role))
                ids, texts = (batch.column(c).take(own) for c in ("doc_id", "text"))
                for a, b in slices(texts):
                    open_blocks[role].add(ids[a:b], texts[a:b])
                    if open_blocks[role].n >= BLOCK_WORDS:
                        yield open_blocks[role].packed()
                        open_blocks[role] = Block(role)
        yield from (block.packed() for block in open_blocks.values() if block.n)

    # Blocks are named at random, so they are kept before anything refers to them.
    return stored(docs.select("doc_id", "role", "text").mapInArrow(pack, PACKED), "lm-blocks")


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for two."""
    x = first * np.uint64(0x9E3779B97F4A7C15) ^ second
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


class Opened:
    """A packed block, read again: its words, their distinct pairs, and the
    hashes of both by level (words 1, pairs 2)."""

    def __init__(self, row: dict):
        self.words = grown(row["words"], row["n"], np.int32).astype(np.int64)
        names = np.frombuffer(row["names"], np.uint64)
        # Every document follows an end, so its first word does too.
        before = np.r_[len(names) - 1, self.words[:-1]]
        self.pairs, self.at, self.counts = np.unique(before * len(names) + self.words, return_inverse=True, return_counts=True)
        self.first, self.second = np.divmod(self.pairs, len(names))
        self.keys = {1: names, 2: pair_keys(names[self.first], names[self.second])}

    def occurrences(self, level: int) -> np.ndarray:
        return self.counts if level == 2 else np.bincount(self.words, minlength=len(self.keys[1]))

    def by_shard(self, level: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """An order of the level's keys by shard, and where each shard starts."""
        shard = (self.keys[level] % np.uint64(shards)).astype(np.int64)
        return np.argsort(shard, kind="stable"), np.r_[0, np.cumsum(np.bincount(shard, minlength=shards))]


def asked_counts(blocks: DataFrame, shards: int) -> DataFrame:
    """What each block asks of each shard, and what it has to add."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Opened(row)
                for level in (1, 2):
                    order, bounds = block.by_shard(level, shards)
                    keys, counts = block.keys[level][order], block.occurrences(level)[order].astype(np.uint32)
                    parts = [(i, a, b) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
                    yield pa.RecordBatch.from_pydict({
                        "level": pa.array([level] * len(parts), pa.int32()), "shard": pa.array([i for i, _, _ in parts], pa.int32()),
                        "block": pa.array([row["block"]] * len(parts)), "role": pa.array([row["role"]] * len(parts), pa.int32()),
                        "keys": pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
                        "counts": pa.array([shrunk(counts[a:b]) for _, a, b in parts], pa.binary())})

    return blocks.select("block", "role", "words", "names", "n").mapInArrow(ask, ASKED)


def answered(asked: pa.Table) -> pa.Table:
    """One shard's answers.  ``known`` are the counts of all documents that
    count; ``rest`` leaves out those for the weights, and only they get it."""
    rows = asked.to_pylist()
    keys = [np.frombuffer(r["keys"], np.uint64) for r in rows]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    rest, tuning = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    places = np.split(at, np.cumsum([len(k) for k in keys])[:-1])
    for row, place in zip(rows, places):
        if row["role"] != SCORED:
            # A block asks for a key once, so no place is added to twice.
            (tuning if row["role"] == TUNING else rest)[place] += grown(row["counts"], len(place), np.uint32)
    known = rest + tuning
    return pa.table({
        "block": asked.column("block"), "role": asked.column("role"), "level": asked.column("level"), "shard": asked.column("shard"),
        "known": pa.array([shrunk(known[p]) for p in places], pa.binary()),
        "rest": pa.array([shrunk(rest[p]) if r["role"] == TUNING else b"" for r, p in zip(rows, places)], pa.binary()),
        "distinct": pa.array([int((known > 0).sum())] + [0] * (len(rows) - 1), pa.int64())})


def counts_of(block: Opened, replies: pa.Table, shards: int, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The counts of a block's words and of its pairs."""
    given = {(r["level"], r["shard"]): r[column] for r in replies.select(["level", "shard", column]).to_pylist()}
    found = []
    for level in (1, 2):
        order, bounds = block.by_shard(level, shards)
        counts = np.zeros(len(order), np.int64)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if a < b:
                counts[order[a:b]] = grown(given[level, i], b - a, np.int64)
        found.append(counts)
    return found[0], found[1]


def bucket(seen: np.ndarray) -> np.ndarray:
    """The step of a preceding word that was seen so often: 0 for never."""
    return np.log2(seen + 1.0).astype(np.int64)


#: Estimates are told apart by quarters of a power of two when weights are learned.
FINENESS = 4
NEVER = -1000


def rounded(estimate: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(estimate > 0, np.round(FINENESS * np.log2(estimate)), NEVER).astype(np.int32)


def learned_weights(events: np.ndarray, even: float, passes: int = 60, trust: float = 10.0) -> np.ndarray:
    """Weights (even share, word, pair) for each bucket of the preceding word.

    ``events`` has rows (bucket, word estimate, pair estimate, number), with
    estimates as :func:`rounded`.  A bucket with few events leans on the weights
    of all together, which count for ``trust`` events."""
    steps, times = events[:, 0].astype(int), events[:, 3].astype(float)
    estimates = np.column_stack([np.full(len(events), even), *[
        np.where(e == NEVER, 0.0, 2.0 ** (e / FINENESS)) for e in events[:, 1:3].T.astype(float)]])

    def expected(weights: np.ndarray) -> np.ndarray:
        parts = estimates * weights
        return parts / parts.sum(axis=1, keepdims=True) * times[:, None]

    common = np.full(3, 1 / 3)
    for _ in range(passes):
        common = expected(common).sum(axis=0) + 1
        common /= common.sum()
    weights = np.tile(common, (64, 1))
    for _ in range(passes):
        total = np.zeros_like(weights)
        np.add.at(total, steps, expected(weights[steps]))
        weights = total + trust * common
        weights /= weights.sum(axis=1, keepdims=True)
    weights[0, 2] = 0  # nothing is known to follow a word never seen
    weights[0] /= weights[0].sum()
    return weights


def word_scores(docs: DataFrame, counted: Column, tuning: Column) -> DataFrame:
    """Log10 probabilities of all ``docs`` (doc_id, text), learned from those
    that ``counted`` selects; ``tuning`` selects those of them that weights are
    learned on.

    Returns a row for each document: doc_id, n_tokens (words and one end), n_known
    (tokens that occur in counted documents), train_tokens, base_score (by single
    words, each seen a tenth more often) and score (by the mixture).  Null and
    empty texts are an end alone.  If nothing counts, all words are unknown."""
    role = F.when(F.coalesce(counted, F.lit(False)), F.when(F.coalesce(tuning, F.lit(False)), TUNING).otherwise(COUNTED))
    blocks = packed_blocks(docs.select("doc_id", F.coalesce(role, F.lit(SCORED)).alias("role"), "text"))
    sizes = {r["role"]: r["n"] for r in blocks.groupBy("role").agg(F.sum("n").alias("n")).collect()}
    shards = max(1, math.ceil(sum(sizes.values()) / SHARD_WORDS))
    rest_tokens = sizes.get(COUNTED, 0)
    tokens = rest_tokens + sizes.get(TUNING, 0)
    replies = stored(asked_counts(blocks, shards).groupBy("level", "shard").applyInArrow(answered, REPLIES), "lm-replies")
    known_words = replies.where("level = 1").agg(F.sum("distinct")).first()[0] or 0
    even = 1 / (known_words + 1)

    def estimates(block: Opened, replies: pa.Table, column: str, total: int) -> tuple:
        """For every distinct pair: counts of the preceding and the own word,
        and the estimates by word and by pair."""
        words, pairs = counts_of(block, replies, shards, column)
        before, own = words[block.first], words[block.second]
        return before, own, own / max(total, 1), pairs / np.maximum(before, 1)

    def events(left: pa.Table, right: pa.Table) -> pa.Table:
        block = Opened(left.to_pylist()[0])
        before, _, by_word, by_pair = estimates(block, right, "rest", rest_tokens)
        kinds, at = np.unique(np.column_stack([bucket(before), rounded(by_word), rounded(by_pair)]), axis=0, return_inverse=True)
        times = np.bincount(at.ravel(), weights=block.counts, minlength=len(kinds)).astype(np.int64)
        return pa.table({**{c: pa.array(kinds[:, i].astype(np.int32)) for i, c in enumerate(("step", "word", "pair"))}, "n": times})

    parts = ["block", "words", "names", "n"]
    # A row for each combination of rounded estimates: bounded, however large the corpus.
    held = (blocks.where(F.col("role") == TUNING).select(*parts).groupBy("block")
            .cogroup(replies.where(F.col("role") == TUNING).select("block", "level", "shard", "rest").groupBy("block"))
            .applyInArrow(events, "step int, word int, pair int, n bigint")
            .groupBy("step", "word", "pair").agg(F.sum("n").alias("n")).collect())
    weights = learned_weights(np.array([tuple(r) for r in held], np.int64).reshape(-1, 4), even)
    if not tokens:
        weights[:] = [1, 0, 0]

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        block = Opened(row)
        before, own, by_word, by_pair = estimates(block, right, "known", tokens)
        mix = weights[bucket(before)]
        score = np.log10(mix[:, 0] * even + mix[:, 1] * by_word + mix[:, 2] * by_pair)
        base = np.log10((own + 0.1) / (tokens + 0.1 * (known_words + 1)))
        starts = np.r_[0, np.cumsum(row["lengths"])[:-1]]
        summed = lambda values: np.add.reduceat(values[block.at], starts)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": pa.array(row["lengths"], pa.int64()),
                         "n_known": summed((own > 0).astype(np.int64)), "base_score": summed(base), "score": summed(score)})

    found = (blocks.select(*parts, "doc_ids", "lengths").groupBy("block")
             .cogroup(replies.select("block", "level", "shard", "known").groupBy("block")).applyInArrow(scored, FOUND))
    return found.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
