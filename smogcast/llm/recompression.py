"""Locally consistent names for word sequences, by rounds of run and pair compression.

First each maximal run of one word becomes a symbol.  Every round then replaces
each adjacent pair whose first symbol is on the left side and whose second is on
the right side of a random split of all symbols.  Equal neighbours of later
rounds stay apart: naming their runs would tie each symbol to more words around
it.  A symbol's name is a hash of what it stands for, so tasks agree on names
without talking to each other.

For every symbol the range of words is kept that its existence depends on.
Wherever those words occur, the same symbol occurs; so a passage holds the same
symbols at each of its copies, except near its two ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from smogcast.llm.words import mix


@dataclass
class Symbols:
    """Symbols in text order; ``low`` to ``high`` are the words that settle each one, ``length`` sums its words' sizes."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray


def _combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + (b ^ np.uint64(0xD1B54A32D192ED03)))


def _runs(s: Symbols, first: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Replace runs.  What lies beyond the ends of a run, also of one symbol, settles how long it is."""
    new = np.ones(len(s.name), dtype=bool)
    new[1:] = (s.name[1:] != s.name[:-1]) | first[1:]
    at = np.flatnonzero(new)
    count = np.diff(at, append=len(new))
    last = at + count - 1
    name = np.where(count > 1, _combine(s.name[at], count.astype(np.uint64)), s.name[at])
    before, after = np.maximum(at - 1, 0), np.minimum(last + 1, len(new) - 1)
    low = np.where(first[at], s.low[at] - OUTSIDE, np.minimum(s.low[at], s.low[before]))
    high = np.where(np.append(first[1:], True)[last], s.high[last] + OUTSIDE, np.maximum(s.high[last], s.high[after]))
    return Symbols(name, low, high, np.add.reduceat(s.length, at)), first[at]


#: Added to a range that reaches past the text, so that no window holds it.
OUTSIDE = 1 << 20


def _pairs(s: Symbols, first: np.ndarray, seed: int) -> tuple[Symbols, np.ndarray]:
    right = (mix(s.name + np.uint64(seed)) & np.uint64(1)).astype(bool)
    ends = np.append(first[1:], True)
    n = len(right)
    joins = np.zeros(n, dtype=bool)
    joins[:-1] = ~right[:-1] & right[1:] & ~first[1:]
    joined = np.zeros(n, dtype=bool)
    joined[1:] = joins[:-1]
    after, before = np.minimum(np.arange(n) + 1, n - 1), np.maximum(np.arange(n) - 1, 0)
    # A left symbol is settled with its follower, a right one with its forerunner, paired or not.
    low = np.where(right, np.where(first, s.low - OUTSIDE, np.minimum(s.low, s.low[before])), s.low)
    high = np.where(right, s.high, np.where(ends, s.high + OUTSIDE, np.maximum(s.high, s.high[after])))
    low = np.where(joins, np.minimum(s.low, s.low[after]), low)
    name = np.where(joins, _combine(s.name, s.name[after]), s.name)
    length = np.where(joins, s.length + s.length[after], s.length)
    kept = ~joined
    return Symbols(name[kept], low[kept], high[kept], length[kept]), first[kept]


def compress(words: np.ndarray, sizes: np.ndarray, first: np.ndarray, rounds: int) -> Symbols:
    """Name the symbols of many texts after ``rounds`` rounds of pairs; ``first`` marks each text's first word."""
    at = np.arange(len(words))
    symbols = Symbols(words, at, at + 1, sizes)
    symbols, first = _runs(symbols, first)
    for seed in range(1, rounds + 1):
        symbols, first = _pairs(symbols, first, seed)
    return symbols
