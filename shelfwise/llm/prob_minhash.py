"""ProbMinHash signatures of weighted word shingles.

A shingle that occurs n times in a text weighs 1 + ln(n) there, so a line repeated a thousand
times counts more than once but never drowns the rest. Every distinct shingle sends points at
exponential intervals of mean 1 / weight, each to a register drawn from its hash. A register
keeps its earliest point. A shingle stops once its next point is later than all registers of
its text hold, so most send one point only. Two texts agree in a register with the
probability Jaccard similarity of their weighted shingles.
"""

from __future__ import annotations

import numpy as np

from shelfwise.llm.word_hashes import WordRuns, mix


def shingles(texts: list[str], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of `k` words: text number, hash and weight, sorted by text and hash.

    A text of fewer than `k` words is one shingle; one without words has none.
    """
    words = WordRuns(texts)
    begin, hashes = words.runs(k)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < k))
    owner = np.append(np.searchsorted(words.first, begin, "right") - 1, short)
    hashes = np.append(hashes, words.hashes(words.first[short], words.first[short + 1]))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashes[at], 1 + np.log(np.diff(np.append(at, len(owner))))


def probability_jaccard(pair: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Similarity of `n` pairs of texts, from the weights of all their shingles (0 where one lacks it).

    It is the sum over shared shingles d of 1 / sum over e of max(a_e / a_d, b_e / b_d). By
    falling a_e / b_e, the first part of the inner sum takes the left term and the rest the right.
    """
    order = np.lexsort((-a / np.maximum(b, 1e-300), pair))
    pair, a, b = pair[order], a[order], b[order]
    ends = np.cumsum(np.bincount(pair, minlength=n))
    sum_a, sum_b = np.append(0, np.cumsum(a)), np.append(0, np.cumsum(b))
    before = np.append(0, ends)[pair]
    shared = np.flatnonzero((a > 0) & (b > 0))
    inner = (sum_a[shared + 1] - sum_a[before[shared]]) / a[shared] + (sum_b[ends[pair[shared]]] - sum_b[shared + 1]) / b[shared]
    return np.bincount(pair[shared], 1 / inner, n)


def signatures(texts: list[str], k: int, registers: int) -> np.ndarray:
    """One row of 32-bit register values per text; all zero for a text without words."""
    owner, hashes, weights = shingles(texts, k)
    earliest = np.full(len(texts) * registers, np.inf)
    winner = np.zeros(len(texts) * registers, np.uint64)
    time, state = np.zeros(len(owner)), hashes
    while len(owner):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p((state >> np.uint64(11)) * -(2.0 ** -53)) / weights
        slot = owner * registers + (mix(~state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        winner[slot[won]] = hashes[won]
        open_texts, owner_of = np.unique(owner, return_inverse=True)
        latest = earliest.reshape(-1, registers)[open_texts].max(axis=1)
        going = time < latest[owner_of]
        owner, hashes, weights, time, state = (x[going] for x in (owner, hashes, weights, time, state))
    return (winner >> np.uint64(32)).astype(np.uint32).reshape(-1, registers)
