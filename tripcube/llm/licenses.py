"""Licence notices in texts, exact and with small errors.

A notice allows a few edits for its length.  Split into one piece more than
that, at least one piece stands unharmed in any copy within the bound
(pigeonhole principle).  All pieces are searched for at once; around each hit
the ``regex`` library's bounded-error matching decides and counts the edits.
Short phrases are found exactly, as consecutive words.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcube.llm.arrow import utf8

#: Phrases that count wherever their words follow each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices that may have errors, lower case and without punctuation.
NOTICES = {
    "all rights reserved": "reserved",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2": "apache",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "dedicated to the public domain": "public-domain",
}
CHARACTERS_PER_EDIT = 10

# Words are runs of digits, letters and non-ASCII; A-Z is lowered.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
WORDS_ONLY = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                   for c in range(256))


@lru_cache(1)
def seeds() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    """The automaton of all pieces, each with its notices and offsets, and the
    notices as patterns that prefer the best match."""
    pieces: dict[str, list[tuple[str, int, int]]] = {}
    patterns = {}
    for notice in NOTICES:
        edits = len(notice) // CHARACTERS_PER_EDIT
        bounds = np.linspace(0, len(notice), edits + 2).astype(int)
        for a, b in zip(bounds[:-1], bounds[1:]):
            pieces.setdefault(notice[a:b], []).append((notice, int(a), edits))
        patterns[notice] = regex.compile(rf"(?b)(?<=\x20)(?:{notice}){{e<={edits}}}(?=\x20)")
    automaton = ahocorasick.Automaton()
    for piece, of in pieces.items():
        automaton.add_word(piece, (len(piece), of))
    automaton.make_automaton()
    return automaton, patterns


def find_notices(text: bytes) -> tuple[int, list[dict]]:
    """The number of words, and all places by first word: label, base (a
    phrase found exactly), edits, likeness (1 less edits by length), the first
    and last word, and the span in code points of the text."""
    words = text.translate(WORDS_ONLY).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    found: dict[tuple, tuple[int, float, int]] = {}
    for phrase, label in PHRASES.items():
        at = joined.find(f" {phrase} ")
        while at >= 0:
            found[label, True, at + 1] = (0, 1.0, at + 1 + len(phrase))
            at = joined.find(f" {phrase} ", at + 1)
    automaton, patterns = seeds()
    tried = set()
    for last, (length, of) in automaton.iter(joined):
        for notice, offset, edits in of:
            start = last - length + 1 - offset
            # Hits of one copy lie within its edits: one window serves them all.
            window = (notice, start // (2 * edits + 1))
            if window in tried:
                continue
            tried.add(window)
            low = max(0, start - 3 * edits - 2)
            if m := patterns[notice].search(joined, low, start + len(notice) + 3 * edits + 3):
                count = sum(m.fuzzy_counts)
                found.setdefault((NOTICES[notice], False, m.start()), (count, 1 - count / len(notice), m.end()))
    if not found:
        return len(words), []
    spans = [m.span() for m in WORD.finditer(text)]
    heads = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
    blanks = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    places = []
    for (label, base, start), (edits, likeness, end) in found.items():
        first = int(np.searchsorted(blanks, start)) - 1
        last = first + joined[start:end].strip().count(" ")
        places.append({"label": label, "base": base, "edits": edits, "likeness": likeness, "first_word": first,
                       "last_word": last, "start": int(heads[spans[first][0]]), "end": int(heads[spans[last][1]])})
    return len(words), sorted(places, key=lambda p: (p["first_word"], p["label"], not p["base"]))


def license_notices(text: Column) -> Column:
    """(n_words, places) of a text, places as in :func:`find_notices`.  Null
    and empty texts have no words and no places."""
    place = [("label", pa.string()), ("base", pa.bool_()), ("edits", pa.int64()), ("likeness", pa.float64()),
             ("first_word", pa.int64()), ("last_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]
    kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.struct(place)))])

    @F.arrow_udf("struct<n_words:bigint,places:array<struct<label:string,base:boolean,edits:bigint,likeness:double,"
                 "first_word:bigint,last_word:bigint,start:bigint,end:bigint>>>")
    def notices(texts: pa.Array) -> pa.Array:
        data, at = utf8(texts)
        return pa.array([dict(zip(("n_words", "places"), find_notices(data[a:b].tobytes())))
                         for a, b in zip(at[:-1], at[1:])], kind)

    return notices(text)
