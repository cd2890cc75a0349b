"""White-space words of many texts at once, as numpy arrays over one Arrow buffer.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts are taken in slices of bounded size, so
memory follows the longest single text and never a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; one longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257))
_BYTE_VALUE[_SPACE] = 0


@dataclass
class Words:
    """Words of consecutive texts: ``first[t]`` is the index of text ``t``'s first word, with one entry more than texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit value for each word, equal for equal bytes (A-Z as a-z if ``fold_case``)."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        begin = self.starts[0]
        data = self.data[begin:]
        values = _BYTE_VALUE[_LOWER[data] if fold_case else data]
        starts = self.starts - begin
        reach = np.diff(starts, append=len(data))
        place = np.arange(len(data)) - np.repeat(starts, reach)
        weights = mix(np.arange(1, int(reach.max()) + 1)) | np.uint64(1)
        return mix(np.add.reduceat(values * weights[place], starts) + (self.ends - self.starts).astype(np.uint64))


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts stay within ``SLICE_BYTES`` (or a single row)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(total, total[at] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``start, start + 1, ...`` of ``count`` values for every pair."""
    counts = np.asarray(counts, dtype=np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(np.asarray(starts, dtype=np.int64) - before, counts)
