"""Remove passages that already occur earlier in the corpus.

Two passes over the texts find every repeated window of words without sorting
all windows.  The first names symbols by recompression and picks for each window
the symbol of most letters that the window itself settles, so equal windows pick
equal symbols; about one symbol in nine words is sent on.  Only windows whose symbol
occurs elsewhere too are then hashed whole and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.llm.frames import carry, restore, stored, text_key
from smogcast.llm.recompression import compress
from smogcast.llm.words import Words, mix, ranges, slices, split_words

#: Rounds of recompression: symbols of about four words, settled by about seven.
ROUNDS = 3
#: Occurrences of one symbol that may meet in one task.
GROUP_ROWS = 200_000

#: Windows in one run at most: a number's bits tell which of them are repeats.
RUN = 32

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def _window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """A hash of every ``window`` consecutive words, also across texts (callers skip those)."""
    powers, inverse = (np.cumprod(np.full(len(words), x, dtype=np.uint64)) for x in (_BASE, _INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    return mix((sums[window:] - sums[:-window]) * inverse[: len(sums) - window])


def _anchors(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """For each run of windows that pick one symbol: its name, the text, the first window and their number."""
    count = np.maximum(np.diff(words.first) - window + 1, 0)
    at = ranges(words.first[:-1], count)
    text = np.repeat(np.arange(len(count)), count)
    if not len(at):
        return (np.zeros(0, np.uint64), text, at, at)
    hashes = words.hashes()
    begins = np.zeros(len(hashes) + 1, dtype=bool)
    begins[words.first[:-1]] = True
    symbols = compress(hashes, words.ends - words.starts, begins[:-1], ROUNDS)
    lead = np.searchsorted(np.maximum.accumulate(np.maximum(symbols.low, 0)), at)
    picked, longest = np.full(len(at), -1), np.zeros(len(at), dtype=np.int64)
    for step in range(window):
        q = np.minimum(lead + step, len(symbols.name) - 1)
        inside = symbols.high[q] <= at + window
        if not inside.any():
            break
        better = inside & (symbols.low[q] >= at) & (symbols.length[q] > longest)
        picked[better], longest[better] = q[better], symbols.length[q[better]]
    # A window that settles no symbol, such as one long run of a word, stands for itself.
    alone = picked < 0
    name = np.where(alone, _window_hashes(hashes, window)[at], symbols.name[picked])
    new = np.ones(len(at), dtype=bool)
    new[1:] = alone[1:] | (picked[1:] != picked[:-1]) | (text[1:] != text[:-1])
    place = np.arange(len(at))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % RUN == 0
    lead = np.flatnonzero(new)
    return name[lead], text[lead], at[lead] - words.first[text[lead]], np.diff(lead, append=len(at))


def _find_anchors(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                name, text, start, count = _anchors(split_words(part.column("text")), window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), part.column("id").take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    names=["name", "id", "start", "count"],
                )

    return find


#: A spot is a word's number times this, plus some bits of its text's hash that tell rows of one id apart.
SPOT = 1 << 16


def _spots(part: pa.RecordBatch) -> np.ndarray:
    return part.column("key").to_numpy() & (SPOT - 1)


def _hash_windows(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("spans").is_valid())
            for part in slices(batch, "text"):
                words, spans = split_words(part.column("text")), part.column("spans")
                text = np.repeat(np.arange(len(part)), spans.value_lengths().to_numpy(zero_copy_only=False))
                span = spans.flatten()
                start, count = (span.field(f).to_numpy(zero_copy_only=False) for f in ("start", "count"))
                # Rows that share an id also get each other's spans, which may reach past a shorter text.
                count = np.clip(np.diff(words.first)[text] - window + 1 - start, 0, count)
                hashes = _window_hashes(words.hashes(), window)[ranges(start + words.first[text], count)]
                edges = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
                spot = _spots(part)[text] + start.astype(np.int64) * SPOT
                yield pa.RecordBatch.from_arrays(
                    [span.field("name"), span.field("parts"), part.column("id").take(pa.array(text)), pa.array(spot), pa.ListArray.from_arrays(edges, hashes.view(np.int64))],
                    names=["name", "parts", "id", "spot", "hashes"],
                )

    return find


def _remove(window: int):
    def cut(part: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words, later = split_words(part.column("text")), part.column("later")
        total = np.diff(words.first)
        text = np.repeat(np.arange(len(part)), np.nan_to_num(later.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
        runs = later.flatten()
        if not len(text):
            return part.column("text"), total, np.zeros(len(part), np.int64)
        spot, repeats = (runs.field(f).to_numpy(zero_copy_only=False) for f in ("spot", "repeats"))
        own = spot & (SPOT - 1) == _spots(part)[text]
        run, step = np.nonzero(repeats[own][:, None] >> np.arange(RUN) & 1)
        at = (spot[own] // SPOT + words.first[text[own]])[run] + step
        change = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        # A word goes with the white space behind it, up to the next word or the text's end.
        until = np.append(words.starts[1:], len(words.data))
        until[words.first[1:][total > 0] - 1] = words.offsets[1:][total > 0]
        edges = np.zeros(len(words.data) + 1, dtype=np.int8)
        np.add.at(edges, words.starts[gone], 1)
        np.add.at(edges, until[gone], -1)
        kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
        offsets = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
        texts = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[kept]))
        nulls = part.column("text").is_null()
        return pa.compute.if_else(nulls, None, texts.cast(pa.string())), total, removed[words.first[1:]] - removed[words.first[:-1]]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, total, removed = cut(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), text, part.column("rest"), pa.array(total.astype(np.int64)), pa.array(removed.astype(np.int64))],
                    names=["id", "text", "rest", "n_words", "n_removed"],
                )

    return remove


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one.
    Windows are judged on the input, not on what is left.  All columns return,
    the text without the removed words and the white space behind them, plus
    ``n_words`` and ``n_removed``; input columns of these two names are replaced.

    A null text stays null and counts no words.  Texts shorter than a window
    stay as they are.  A null id sorts first.  Rows that share an id count as
    one document at the same place, so a repeated row loses nothing to its copy.
    """
    # A struct is never null itself, so plain equality joins null ids too, and on the same partitioning as the groups.
    owner = F.struct("id")
    texts = carry(docs, id=id_column, text=text_column).withColumn("key", text_key()).withColumn("owner", owner)
    id_type = docs.schema[id_column].dataType.simpleString()
    anchors = texts.select("id", "text").mapInArrow(_find_anchors(window), f"name long, id {id_type}, start int, count int")
    # Stored, so that the join below exchanges both sides for itself and Spark can split its common names.
    shared = anchors.groupBy("name").count().filter("count > 1").select("name", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts"))
    shared = stored(shared, "shared-names")
    spans = anchors.join(shared, "name").groupBy(owner.alias("span_owner")).agg(F.collect_list(F.struct("name", "parts", "start", "count")).alias("spans"))
    same = F.col("owner") == F.col("span_owner")
    hashed = texts.join(spans, same, "left").mapInArrow(_hash_windows(window), f"name long, parts int, id {id_type}, spot long, hashes array<long>")

    # Runs of windows travel together.  Very common ones are compared in parts by id; then only the parts' first ones meet.
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("id"), "parts")).otherwise(0)
    windows = hashed.withColumn("part", part).repartition("name", "part").select("*", F.posexplode("hashes").alias("step", "hash"))
    # Rows that share an id start together where their words' numbers are equal.
    windows = windows.withColumn("place", F.struct("id", (F.floor(F.col("spot") / SPOT) + F.col("step")).alias("at")))
    compared = windows.select("name", "part", "parts", "hash", "spot", "step", "place", F.min("place").over(Window.partitionBy("name", "part", "hash")).alias("first"))
    heads = compared.filter("parts > 1 and place = first").withColumn("first", F.min("place").over(Window.partitionBy("name", "hash")))
    # Both readings ask for the same columns, so what was exchanged is used twice.
    repeats = F.bit_or(F.expr("shiftleft(1L, step)")).alias("repeats")
    later = compared.filter("parts > 0 and place > first").groupBy("name", "part", F.col("place.id").alias("id"), "spot").agg(repeats).select("id", "spot", "repeats")
    later = later.union(heads.filter("place > first").groupBy("name", "hash", F.col("place.id").alias("id"), "spot").agg(repeats).select("id", "spot", "repeats"))
    later = later.groupBy(owner.alias("span_owner")).agg(F.collect_list(F.struct("spot", "repeats")).alias("later"))

    rest = texts.schema["rest"].dataType.simpleString()
    result = texts.join(later, same, "left").mapInArrow(_remove(window), f"id {id_type}, text string, rest {rest}, n_words long, n_removed long")
    return restore(result, docs, ["n_words", "n_removed"], id=id_column, text=text_column)
