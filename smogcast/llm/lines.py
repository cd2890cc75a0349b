"""Remove lines that already occur earlier in the corpus, also with a few characters changed.

Candidates come from a partition of each line into one segment more than the edits allowed: some
segment of the one line then occurs unchanged in the other, at nearly the same place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.frames import carry, restore, stored, text_key
from smogcast.llm.words import mix, slices

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Lines:
    """All lines of some texts as characters in one array, with hashes of any stretch."""

    def __init__(self, part: pa.RecordBatch):
        texts = part.column("text").to_pylist()
        data = np.frombuffer("".join([(t or "") + "\n" for t in texts]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.ends = np.flatnonzero(data == 10)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]).astype(np.int64)
        self.sizes = self.ends - self.starts
        bounds = np.cumsum([len(t or "") + 1 for t in texts])
        self.text = np.searchsorted(bounds, self.starts, side="right")
        self.number = np.arange(len(self.ends)) - np.searchsorted(self.text, self.text)
        values = mix(data.astype(np.uint64) + np.uint64(1))
        powers = np.cumprod(np.full(len(data), _BASE, dtype=np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
        self.inverse = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(data), _INVERSE, dtype=np.uint64))])
        # One bit for every pair of neighbouring characters, flipped by each occurrence: an edit flips four at most.
        pairs = np.left_shift(np.uint64(1), mix(values[:-1] * np.uint64(3) + values[1:]) >> np.uint64(58))
        pairs = np.append(pairs, np.uint64(0))
        pairs[self.ends] = 0
        pairs[self.ends[self.sizes > 0] - 1] = 0
        self.bits = np.bitwise_xor.reduceat(pairs, self.starts)
        self.blank = np.add.reduceat((data > 32).astype(np.int32), self.starts) == 0

    def hash(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return mix((self.sums[starts + sizes] - self.sums[starts]) * self.inverse[starts] + sizes.astype(np.uint64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.filter(batch.column("text").is_valid()), "text"):
            lines = _Lines(part)
            text = pa.array(lines.text)
            found = pa.RecordBatch.from_arrays(
                [part.column("id").take(text), part.column("key").take(text), pa.array(lines.number.astype(np.int32)), pa.array(lines.hash(lines.starts, lines.sizes).view(np.int64))],
                names=["id", "key", "number", "line"],
            )
            yield found.filter(pa.array(~lines.blank))


def _segments(edits: int, least: int, probe: bool):
    """Keys of all segments, or of all stretches that may equal a segment of a line no longer than this one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(batch.column("text").is_valid()), "text"):
                lines = _Lines(part)
                line = lines.hash(lines.starts, lines.sizes)
                own = np.unique(line, return_index=True)[1]
                own = own[lines.sizes[own] >= least]
                found = []
                for shorter in range(edits + 1) if probe else [0]:
                    at = own[lines.sizes[own] - shorter >= least]
                    size = lines.sizes[at] - shorter
                    for k in range(edits + 1):
                        begin, end = k * size // (edits + 1), (k + 1) * size // (edits + 1)
                        # Edits before a segment and behind it both bound how far it may have moved.
                        low, high = (max(-k, shorter - edits + k), min(k, shorter + edits - k)) if probe else (0, 0)
                        for shift in range(low, high + 1):
                            key = mix(lines.hash(lines.starts[at] + begin + shift, end - begin) + (size * (edits + 1) + k).astype(np.uint64))
                            found.append((key, at))
                keys, at = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (keys, line[at], lines.bits[at])], names=["segment", "line", "bits"])

    return cut


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and replacements turn one text into the other.

    For each number of edits one integer holds, as bits, the diagonals near the main one on which the
    texts can be matched so far, so each letter takes a few operations.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    width = 2 * edits + 1
    # At first e edits can skip up to e letters of ``a``.
    mask, reach = (1 << width) - 1, [((1 << (e + 1)) - 1) << edits & ((1 << width) - 1) for e in range(edits + 1)]
    for column, letter in enumerate(b):
        same = 0
        for k in range(width):
            row = column + k - edits
            if 0 <= row < len(a) and a[row] == letter:
                same |= 1 << k
        before, new = 0, []
        for e, old in enumerate(reach):
            now = old & same
            if e:
                # A replacement stays on the diagonal, an insertion leaves it downwards, a deletion upwards.
                now |= before | before >> 1
                now |= new[e - 1] << 1
            new.append(now & mask)
            before = old
        reach = new
        if not any(reach):
            return False
    return bool(reach[edits] >> (len(a) - len(b) + edits) & 1)


def _confirm(edits: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_edits(a, b, edits) for a, b in zip(batch.column("text").to_pylist(), batch.column("other_text").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return confirm


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            lines = [] if text is None else text.split("\n")
            if gone:
                drop = set(gone)
                text = "\n".join([line for k, line in enumerate(lines) if k not in drop])
            texts.append(text), totals.append(len(lines)), removed.append(len(gone or ()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), batch.column("rest"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], names=["id", "text", "rest", "n_lines", "n_removed"])


def _near_lines(texts: DataFrame, firsts: DataFrame, edits: int, least: int) -> DataFrame:
    """Lines that differ a little from one whose first place is earlier."""
    schema = "segment long, line long, bits long"
    source = texts.select("text")
    held = source.mapInArrow(_segments(edits, least, probe=False), schema)
    asked = source.mapInArrow(_segments(edits, least, probe=True), schema).select("segment", F.col("line").alias("other"), F.col("bits").alias("other_bits"))
    alike = (F.col("line") != F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= 4 * edits)
    pairs = stored(held.join(asked, (held["segment"] == asked["segment"]) & alike).select(F.col("line").alias("a"), F.col("other").alias("b")).distinct(), "line-pairs")
    places = stored(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(firsts, "line"), "line-places")
    found = places.join(texts.select("key", "text"), F.col("first.key") == F.col("key")).groupBy("line", "first").agg(F.first(F.element_at(F.split("text", "\n", -1), F.col("first.number") + 1)).alias("text"))
    found = stored(found, "line-texts")
    both = pairs.join(found.select(F.col("line").alias("a"), "text"), "a").join(found.select(F.col("line").alias("b"), F.col("text").alias("other_text")), "b")
    near = both.mapInArrow(_confirm(edits), "a long, b long")
    place = found.select("line", F.struct("first.id", "first.number", "line").alias("place"))
    near = near.join(place.withColumnRenamed("line", "a").withColumnRenamed("place", "place_a"), "a").join(place.withColumnRenamed("line", "b").withColumnRenamed("place", "place_b"), "b")
    return near.select(F.when(F.col("place_a") < F.col("place_b"), F.col("b")).otherwise(F.col("a")).alias("line")).distinct()


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", edits: int = 1, least: int = 20) -> DataFrame:
    """Remove each line of which an equal or nearly equal one occurs earlier in the corpus.

    Nearly equal lines have at least ``least`` characters and differ by at most ``edits`` inserted,
    deleted or replaced ones.  Earlier means in a document with a smaller id, or above in the same one;
    lines are judged on the input, not on what is left.  Empty lines and lines of blanks stay.  All
    columns return, the text without the removed lines, plus ``n_lines`` and ``n_removed``, which
    replace input columns of these names.

    A null text stays null and has no lines.  A null id sorts first.  Rows that share an id count as one
    document at the same line, so a repeated row loses nothing to its copy.
    """
    if least <= edits:
        raise ValueError("least must be above edits")
    texts = carry(docs, id=id_column, text=text_column).withColumn("key", text_key())
    id_type = docs.schema[id_column].dataType.simpleString()
    source = texts.filter(F.col("text").rlike("\\S"))
    lines = stored(source.select("id", "key", "text").mapInArrow(_describe, f"id {id_type}, key long, number int, line long"), "lines")
    place = F.struct("id", "number", "key")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    near = stored(_near_lines(source, firsts.drop("times"), edits, least), "near-lines") if edits else None

    repeated = lines.join(firsts.filter("times > 1"), "line").filter(~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("number") == F.col("first.number")))).select("id", "key", "number")
    if near is not None:
        repeated = repeated.union(lines.join(near, "line").select("id", "key", "number"))
    gone = repeated.groupBy(F.col("id").alias("gone_id"), F.col("key").alias("gone_key")).agg(F.collect_set("number").alias("gone"))
    joined = texts.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key")), "left")
    result = joined.select("id", "text", "rest", "gone").mapInArrow(_remove, f"id {id_type}, text string, rest {texts.schema['rest'].dataType.simpleString()}, n_lines long, n_removed long")
    return restore(result, docs, ["n_lines", "n_removed"], id=id_column, text=text_column)
