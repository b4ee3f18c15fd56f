"""Whole texts to token ids with a word-level byte-pair vocabulary.

The vocabulary file says how a text is split; no token spans white space, so a
text's ids are those of its white-space-separated parts in a row.  Parts repeat
a lot: each distinct one is encoded once and remembered by its task's process.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tripcube.llm.arrow import utf8
from tripcube.llm.similar import SPACE

END_OF_WORD = "</w>"
#: A word of plain Latin letters and the signs after it.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Merges may overlap in such words, which are left to the general encoder.
TRIPLE = re.compile(r"(.)\1\1")
REMEMBERED = 1_000_000


class WordEncoder:
    """Encodes Arrow arrays of texts; keep one for each process."""

    def __init__(self, path: str):
        self.general = Tokenizer.from_file(path)
        self.general.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["id"] for t in content["added_tokens"]}
        ranks = {self._spelled(t): i for t, i in content["model"]["vocab"].items() if i not in special}
        self.words = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    @staticmethod
    def _spelled(token: str) -> bytes:
        """The bytes of a vocabulary entry, with 0xFF for the end of a word."""
        end = token.endswith(END_OF_WORD)
        return bytes(_byte_letters()[c] for c in token.removesuffix(END_OF_WORD)) + b"\xff" * end

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.filled = np.zeros(1 << 20, np.uint32), 0
        self.starts, self.lengths = np.zeros(REMEMBERED, np.int64), np.zeros(REMEMBERED, np.int64)

    def _encode(self, part: str) -> list[int]:
        plain = PLAIN.fullmatch(part)
        if plain and not TRIPLE.search(word := plain[1].lower()):
            ids = self.words._core_bpe.encode_single_piece(word.encode() + b"\xff")
            return ids + self._signs(plain[2]) if plain[2] else ids
        return self.general.encode(part, add_special_tokens=False).ids

    @lru_cache(10_000)
    def _signs(self, signs: str) -> list[int]:
        return self.general.encode(signs, add_special_tokens=False).ids

    def _learn(self, parts: list[str]) -> np.ndarray:
        """The number of each part, encoding those that are new."""
        if len(self.known) + len(parts) > len(self.starts):
            self._forget()
            if len(parts) > len(self.starts):
                self.starts, self.lengths = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        numbers, known = np.empty(len(parts), np.int64), self.known
        for i, part in enumerate(parts):
            number = known.get(part)
            if number is None:
                number = known[part] = len(known)
                ids = self._encode(part)
                while self.filled + len(ids) > len(self.ids):
                    self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
                self.ids[self.filled:self.filled + len(ids)] = ids
                self.starts[number], self.lengths[number] = self.filled, len(ids)
                self.filled += len(ids)
            numbers[i] = number
        return numbers

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and each text's
        bounds in them.  Nulls count as empty."""
        data, bounds = utf8(texts)
        rows = len(bounds) - 1
        space = SPACE[data]
        first = np.zeros(len(data), bool)
        first[1:] = space[:-1] & ~space[1:]
        first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        starts = np.flatnonzero(first)
        at = np.r_[starts, len(data)].astype(np.int32)
        parts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(data)).dictionary_encode()
        number = self._learn([p.rstrip(" \n") for p in parts.dictionary.to_pylist()])[parts.indices.to_numpy()]
        counts = self.lengths[number]
        done = np.r_[0, np.cumsum(counts)]
        ids = self.ids[np.repeat(self.starts[number] - done[:-1], counts) + np.arange(done[-1])]
        ends = done[np.searchsorted(starts, bounds)]
        return np.insert(ids, ends[1:], end), ends + np.arange(rows + 1)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the rest from 256 on."""
    global _LETTERS
    if not _LETTERS:
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        _LETTERS = {chr(b): b for b in shown}
        _LETTERS |= {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    return _LETTERS


_LETTERS: dict[str, int] = {}


@lru_cache(1)
def encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file."""
    return WordEncoder(path)
