"""Sets of word shingles and their one-permutation sketches, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from smogcast.llm.words import mix, ranges, split_words

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, in order, and where each text's begin (one entry more than texts).

    Words are compared with A-Z as a-z.  A text of fewer than ``size`` words is one shingle of all
    its words; a text without words has none.
    """
    words = split_words(texts)
    total = np.diff(words.first)
    hashes = words.hashes(fold_case=True)
    count = np.where(total >= size, total - size + 1, (total > 0).astype(np.int64))
    at = ranges(words.first[:-1], count)
    text = np.repeat(np.arange(len(total)), count)
    length = np.minimum(total, size)[text]
    values = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        reach = length > k
        values[reach] = mix(values[reach] * np.uint64(3) + hashes[at[reach] + k])
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(total) + 1))


def sketches(values: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One hash splits a set over the bins, each keeping its least value; an empty bin borrows from another.

    The lender is found by hashing the empty bin's number with a growing attempt, until it hits a
    filled bin: optimal densification, whose choices are alike for alike sets.  Empty sets stay ``EMPTY``.
    """
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    place = ((values >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    table = np.full(len(count) * bins, EMPTY)
    np.minimum.at(table, text * bins + place.astype(np.int64), mix(values))
    table = table.reshape(len(count), bins)
    filled = table != EMPTY
    rows, holes = np.nonzero(~filled & (count > 0)[:, None])
    sketch, attempt = table.copy(), 1
    while len(rows):
        lender = (mix(holes.astype(np.uint64) + np.uint64(attempt << 20)) % np.uint64(bins)).astype(np.int64)
        found = filled[rows, lender]
        sketch[rows[found], holes[found]] = table[rows[found], lender[found]]
        rows, holes, attempt = rows[~found], holes[~found], attempt + 1
    return sketch
