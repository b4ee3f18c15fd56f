"""Secrets in texts: fixed patterns plus a linear-chain conditional random field.

The patterns find assignments to secret-sounding names, access keys and long
hexadecimal strings.  The random field tags tokens as the begin (B), inside (I)
or outside (O) of a secret, from their shape, the words and signs beside them
and what the rest of the text looks like; it learns from the spans that the
patterns find in a bounded sample of documents, with some contexts hidden so
that shape counts on its own as well.

Whatever follows a sign (: or =) or a secret-sounding name, up to white space or
a quote, may be a secret, whether it has letters, digits or punctuation.
Elsewhere only tokens of 8 characters or more with both a letter and a digit
may.  All other tokens are O whatever stands beside them, so Viterbi decoding
over the runs of those that may gives the same tags as over whole texts.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.llm.arrow import utf8

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
NAMES = re.compile(rb"passw|secret|token|api_?key", re.I)

#: For training: names that stand before secrets, and what secrets consist of.
NAMES_BEFORE = re.compile(rb"password|passwd|secret|token|api_?key", re.I)
NAMES_LIKE = (b"pwd", b"pass", b"auth", b"bearer", b"credential", b"private_key", b"access_key", b"client_secret", b"token",
              b"passphrase", b"passcode", b"pin")
#: For training: names that stand before ordinary values.
NAMES_UNLIKE = (b"note", b"title", b"page", b"date", b"id", b"see", b"total", b"name")
ALPHABETS = (b"0123456789abcdef", b"0123456789ABCDEF", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
             b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
             b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz01234567890123456789!@#$%^*?!@#$%^*?")

# Tried only where a token begins, so that long strings take linear time.
TOKEN = re.compile(rb"(?<![A-Za-z0-9+/_.=~-])(?=[A-Za-z+/_.=~-]*[0-9])(?=[0-9+/_.=~-]*[A-Za-z])[A-Za-z0-9+/_.=~-]{8,}")
# A value ends where the next assignment of a list (a=1;b=2) begins.
VALUE = rb"""["'`]?([^\s"'`;&,]*(?:[;&,](?!\w+[:=])[^\s"'`;&,]*)*)"""
AFTER_SIGN = re.compile(rb"[:=](?!//)>?[\x20\t]*" + VALUE)
AFTER_NAME = re.compile(rb"(?:passw(?:or)?d|passphrase|passcode|pwd|secret|token|bearer|credentials?|api_?key)"
                        rb"[\x20\t]+(?:is[\x20\t]+)?(?![:=])" + VALUE)
CLOSING = b".,;)]}>"
DIGITS, UPPER, LOWER = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
WORD = re.compile(rb"[A-Za-z\x80-\xff]+")
OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 1 << 12
PER_TOKEN = 11
#: Tokens with nothing but one blank or sign between them form one run.
GAP = 2

Span = tuple[str, int, int]
Token = tuple[int, int]


def pattern_spans(text: bytes) -> list[Span]:
    """Spans of the fixed patterns, in bytes: leftmost and non-overlapping for
    each kind."""
    spans = []
    if NAMES.search(text):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return spans


def candidates(text: bytes) -> Iterator[Token]:
    """Bounds of the tokens that may belong to secrets, in order."""
    near = [m.span(1) for m in AFTER_SIGN.finditer(text)] + [m.span(1) for m in AFTER_NAME.finditer(text.lower())]
    near = sorted((a, a + len(text[a:b].rstrip(CLOSING))) for a, b in near)
    end = 0
    far = TOKEN.finditer(text)
    token = next(far, None)
    for a, b in [*near, (len(text) + 1, 0)]:
        while token and token.start() < a:
            if token.start() >= end and token.end() <= a:
                yield token.span()
            token = next(far, None)
        if end <= a < b:
            yield a, b
            end = b


def runs(text: bytes) -> Iterator[list[Token]]:
    """Runs of neighbouring tokens that may belong to secrets."""
    run: list[Token] = []
    for token in candidates(text):
        if run and token[0] - run[-1][1] > GAP:
            yield run
            run = []
        run.append(token)
    if run:
        yield run


def _hashed(*parts: object) -> int:
    value = 2166136261
    for byte in repr(parts).encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return 1 + value % (FEATURES - 1)


def features(text: bytes, run: list[Token]) -> list[list[int]]:
    """Hashed features of each token of a run; 0 stands for none."""
    crowded = len(text) // 2000 + 1 < len(run)
    found = []
    for i, (start, end) in enumerate(run):
        x = text[start:end]
        digits, upper, lower = (len(x) - len(x.translate(None, kind)) for kind in (DIGITS, UPPER, LOWER))
        before = text[max(0, start - 40):start]
        after = text[end:end + 20]
        words = [w.lower() for w in WORD.findall(before)][-2:]
        follows = WORD.search(after)
        sign = bytes(c for c in before[-4:] if c not in b" \n" and not chr(c).isalnum())
        found.append([
            _hashed("length", min(len(x) // 4, 12)),
            _hashed("case", upper > 0, lower > 0, len(x) - digits - upper - lower > 0),
            _hashed("digits", 8 * digits // len(x)),
            _hashed("variety", 4 * len(set(x)) // min(len(x), 32)),
            _hashed("dots", x.count(b"."), x.count(b"-") > 1),
            _hashed("first", i == 0, crowded),
            _hashed("sign", sign),
            _hashed("before", words[-1] if words else b""),
            _hashed("stem", words[-1][:4] if words else b"", bool(sign)),
            _hashed("further", words[0] if len(words) > 1 else b""),
            _hashed("after", follows[0].lower() if follows else b""),
        ])
    return found


@dataclass(frozen=True)
class SecretModel:
    """Weights of features by tag, and of steps from one tag to the next."""

    emit: np.ndarray
    step: np.ndarray

    def tags(self, found: list[list[int]]) -> list[int]:
        """The likeliest tags of a run, by Viterbi's algorithm."""
        scores = self.emit[np.array(found)].sum(axis=1)
        best, back = scores[0] + self.step[OUTSIDE], []
        for own in scores[1:]:
            ways = best[:, None] + self.step
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + own
        tags = [int(best.argmax())]
        for came in reversed(back):
            tags.append(int(came[tags[-1]]))
        return tags[::-1]

    def spans(self, text: bytes) -> list[Span]:
        """Spans, in bytes, of the secrets that the model tags."""
        spans: list[Span] = []
        for run in runs(text):
            for token, tag in zip(run, self.tags(features(text, run))):
                if tag == BEGIN:
                    spans.append(("model", *token))
                elif tag == INSIDE:
                    spans[-1] = ("model", spans[-1][1], token[1])
        return spans


def find_secrets(text: bytes, model: SecretModel) -> list[Span]:
    """All spans in code points, by start and then kind: those of the
    patterns, and what the model tags outside of them.  Of a token that a
    pattern covers in part, as its alphabet is smaller, the rest counts too."""
    spans = pattern_spans(text)
    fixed = sorted((a, b) for _, a, b in spans)
    starts, reached = [a for a, _ in fixed], list(accumulate((b for _, b in fixed), max))
    for kind, start, end in model.spans(text):
        if before := bisect_left(starts, end):
            start = max(start, reached[before - 1])
        if start < end:
            spans.append((kind, start, end))
    if not spans:
        return []
    heads = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    point = lambda at: int(heads[at - 1]) if at else 0
    return sorted(((k, point(a), point(b)) for k, a, b in spans), key=lambda s: (s[1], KINDS.index(s[0])))


def span_finder(spans: list[Span]) -> Callable[[int], Span | None]:
    """The first of ``spans`` (by kind, then start; none overlaps its own kind)
    that covers a position."""
    kinds: dict[str, list[Span]] = {}
    for span in spans:
        kinds.setdefault(span[0], []).append(span)
    starts = {kind: [s[1] for s in of] for kind, of in kinds.items()}

    def covering(at: int) -> Span | None:
        for kind, of in kinds.items():
            i = bisect_right(starts[kind], at)
            if i and at < of[i - 1][2]:
                return of[i - 1]
        return None

    return covering


def labelled_runs(text: bytes) -> list[dict]:
    """The text's runs with tags taken from the patterns' spans.  Each secret
    comes again with random values and other names before it, as the patterns
    know few names and secrets come in many alphabets, and so do an ordinary
    word and a number after an ordinary name."""
    spans = pattern_spans(text)
    words = [w[0] for w in islice(WORD.finditer(text), 500)] or [b"x"]
    told = []

    def tell(text: bytes, spans: list[Span]) -> list[Span]:
        met, covering = [], span_finder(spans)
        for run in runs(text):
            tags, held = [], None
            for token in run:
                inside = covering(token[0])
                tags.append(OUTSIDE if inside is None else INSIDE if inside == held else BEGIN)
                held = inside
            met += [("model", *token) for token, tag in zip(run, tags) if tag == BEGIN]
            told.append({"features": [x for f in features(text, run) for x in f], "tags": tags})
        return met

    for _, start, end in tell(text, spans):
        rng = np.random.default_rng(zlib.crc32(text[start:end]))
        for alphabet in rng.permutation(len(ALPHABETS))[:4]:
            value = bytes(rng.choice(np.frombuffer(ALPHABETS[alphabet], np.uint8), rng.integers(8, 48)))
            before = NAMES_BEFORE.sub(NAMES_LIKE[rng.integers(len(NAMES_LIKE))], text[max(0, start - 40):start])
            if not value.isalpha() and rng.random() < 0.3:  # no sign between name and value
                before = before.rstrip(b"\"' :=") + b" "
            tell(before + value + text[end:end + 20], [("model", len(before), len(before) + len(value))])
        before = NAMES_BEFORE.sub(NAMES_UNLIKE[rng.integers(len(NAMES_UNLIKE))], text[max(0, start - 40):start])
        for ordinary in (rng.choice(words), b"%d" % rng.integers(3000)):
            tell(before + bytes(ordinary) + text[end:end + 20], [])
    return told


def fit(examples: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, rate: float = 0.5,
        penalty: float = 1e-4, seed: int = 5) -> SecretModel:
    """Fit to runs (features by token, tags) by gradient ascent on their log
    likelihood.  Without examples every token is outside."""
    emit, step = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    emit[0] = 0
    barred = np.zeros((3, 3))
    barred[OUTSIDE, INSIDE] = -1e4  # an inside needs a begin before it
    if not any(tags.any() for _, tags in examples):
        return SecretModel(np.tile([0.0, -1.0, -1.0], (FEATURES, 1)), step + barred)
    rng = np.random.default_rng(seed)
    by_length: dict[int, list] = {}
    for found, tags in examples:
        for a in range(0, len(tags), 8):  # long runs in parts, for training only
            x, y = found[a:a + 8], tags[a:a + 8]
            by_length.setdefault(len(y), []).append((x, y))
            hidden = x.copy()
            hidden[:, rng.permutation(np.arange(6, PER_TOKEN))[:3]] = 0
            by_length[len(y)].append((hidden, y))
    groups = [(np.array([x for x, _ in g]), np.array([y for _, y in g])) for g in by_length.values()]
    groups = [(x, np.where((y == INSIDE) & (np.arange(y.shape[1]) == 0), BEGIN, y)) for x, y in groups]
    total = sum(y.size for _, y in groups)
    past_emit, past_step = np.full_like(emit, 1e-8), np.full_like(step, 1e-8)
    for _ in range(rounds):
        to_emit, to_step = -penalty * emit, -penalty * step
        moves = step + barred
        for x, y in groups:
            scores = emit[x].sum(axis=2)
            n, length = y.shape
            ahead = [scores[:, 0] + moves[OUTSIDE]]
            for t in range(1, length):
                ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + moves, axis=1) + scores[:, t])
            behind = [np.zeros((n, 3))]
            for t in range(length - 1, 0, -1):
                behind.append(np.logaddexp.reduce(moves + (scores[:, t] + behind[-1])[:, None, :], axis=2))
            behind.reverse()
            whole = np.logaddexp.reduce(ahead[-1], axis=1)
            for t in range(length):
                off = np.eye(3)[y[:, t]] - np.exp(ahead[t] + behind[t] - whole[:, None])
                for tag in range(3):
                    to_emit[:, tag] += np.bincount(x[:, t].ravel(), np.repeat(off[:, tag], x.shape[2]), FEATURES) / total
                if t == 0:
                    to_step[OUTSIDE] += off.sum(axis=0) / total
                    continue
                pairs = np.exp(ahead[t - 1][:, :, None] + moves + (scores[:, t] + behind[t])[:, None, :] - whole[:, None, None])
                to_step -= pairs.sum(axis=0) / total
                np.add.at(to_step, (y[:, t - 1], y[:, t]), 1 / total)
        to_emit[0] = 0
        past_emit += to_emit ** 2
        past_step += to_step ** 2
        emit += rate * to_emit / np.sqrt(past_emit)
        step += rate * to_step / np.sqrt(past_step)
    return SecretModel(emit, step + barred)


def train(docs: DataFrame, sample_docs: int = 20_000, seed: int = 9) -> SecretModel:
    """Fit on the runs of about ``sample_docs`` documents, or of all documents
    if there are no more."""
    total = docs.count()
    share = min(1.0, sample_docs / max(total, 1))

    @F.arrow_udf("array<struct<features:array<int>,tags:array<int>>>")
    def told(texts: pa.Array) -> pa.Array:
        data, at = utf8(texts)
        return pa.array([labelled_runs(data[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])],
                        pa.list_(pa.struct([("features", pa.list_(pa.int32())), ("tags", pa.list_(pa.int32()))])))

    chosen = docs.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = chosen.select(F.explode(told("text")).alias("run")).select("run.*").distinct().toArrow()
    examples = sorted(zip(rows.column("features").to_pylist(), rows.column("tags").to_pylist()))
    return fit([(np.array(x).reshape(-1, PER_TOKEN), np.array(y)) for x, y in examples])


def secret_spans(model: SecretModel, text: Column) -> Column:
    """All secrets of a text as an array of (kind, start, end): code points,
    end exclusive.  Null and empty texts have none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        data, at = utf8(texts)
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(data[a:b].tobytes(), model)]
                         for a, b in zip(at[:-1], at[1:])], kind)

    return spans(text)


def without(text: str, spans: list[Span], mask: str) -> str:
    """``text`` with a mask for every span (by start; overlaps count as one)."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(model: SecretModel, text: Column, mask: str = "[secret]") -> Column:
    """The text with every secret replaced.  Null stays null.

    Secrets are found and replaced in one call, so that a task needs one Python
    worker, and only changed texts come back from it."""

    @F.arrow_udf("string")
    def changed(texts: pa.Array) -> pa.Array:
        data, at = utf8(texts)
        found = []
        for a, b in zip(at[:-1], at[1:]):
            whole = data[a:b].tobytes()
            spans = find_secrets(whole, model)
            found.append(without(whole.decode(), spans, mask) if spans else None)
        return pa.array(found, pa.string())

    return F.coalesce(changed(text), text)
