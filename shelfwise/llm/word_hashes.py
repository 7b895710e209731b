"""64-bit hashes of word runs, computed for many texts at once with array operations.

Words are runs of characters other than the blank and the control characters tab to
carriage return. Two runs of words hash alike exactly when their words are equal (but for
chance collisions), whatever white space lies between them. Sums of powers modulo 2^64 have
equal values for some long, regular inputs; so they serve short words and runs of up to a few
hundred words, and longer words are hashed by BLAKE2.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_LONG_WORD = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (SplitMix64's finisher)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


@cache
def _separators() -> np.ndarray:
    found = np.zeros(256, bool)
    found[[32, *range(9, 14)]] = True
    return found


class _Powers:
    """Powers of the multiplier and of its inverse, as many as the longest input so far needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
            size = max(n, (1 << 20) + (1 << 17))
            cls.up = np.cumprod(np.append(np.uint64(1), np.full(size - 1, _MULTIPLIER)), dtype=np.uint64)
            cls.down = np.cumprod(np.append(np.uint64(1), np.full(size - 1, inverse)), dtype=np.uint64)
        return cls.up, cls.down


class WordRuns:
    """The words of several texts, numbered through; `first[i]` is the first word of text i.

    `words` holds each word's own hash, and `letters` their bytes, word i from `starts[i]` on. With `fold`, capital letters A to Z count as small ones.
    """

    def __init__(self, texts: list[str], fold: bool = False):
        raw = [text.encode() for text in texts]
        data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        if fold:
            data = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
        inside = ~_separators()[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        self.letters = letters = data[inside]
        self.starts = starts = np.append(np.flatnonzero(begins[inside]), len(letters))
        text_ends = np.cumsum([len(r) + 1 for r in raw])
        self.first = np.append(0, np.cumsum(begins)[text_ends - 1]).astype(np.int64)
        self.n_words = len(starts) - 1
        up, self._down = _Powers.upto(len(letters) + 1)
        sums = np.append(np.uint64(0), np.cumsum(_byte_values()[letters] * up[:len(letters)], dtype=np.uint64))
        self.words = mix((sums[starts[1:]] - sums[starts[:-1]]) * self._down[starts[:-1]])
        for i in np.flatnonzero(np.diff(starts) > _LONG_WORD):
            self.words[i] = int.from_bytes(hashlib.blake2b(letters[starts[i]:starts[i + 1]], digest_size=8).digest(), "little")
        self._sums = np.append(np.uint64(0), np.cumsum(self.words * up[:self.n_words], dtype=np.uint64))

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the runs of words begin[i] to end[i] - 1."""
        return mix((self._sums[end] - self._sums[begin]) * self._down[begin])

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of `k` words within one text."""
        begin = np.arange(max(0, self.n_words - k + 1))
        text = np.searchsorted(self.first, begin, "right")
        begin = begin[begin + k <= self.first[text]]
        return begin, self.hashes(begin, begin + k)
