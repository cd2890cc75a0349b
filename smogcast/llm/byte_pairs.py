"""Encode texts by ranked merges of byte pairs, and decode them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from smogcast.llm.frames import carry, restore
from smogcast.llm.packing import SPLIT_PATTERN
from smogcast.llm.words import ranges, slices

#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 500_000


class Merges:
    """A vocabulary's ranks, as tables that many words can be looked up in at once."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.width = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a * self.width + b] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int64)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as 32-bit numbers.

        Every round merges, in each word, the pair of lowest rank wherever it occurs.  A pair that arises
        from a merge has a higher rank, so this equals merging one place at a time.
        """
        never = self.width
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        ids = self.single[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_owner = [], []
        while len(ids):
            key = ids[:-1] * self.width + ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.full(len(ids), never)
            rank[:-1] = np.where((self.pairs[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], never)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            size = np.diff(first, append=len(ids))
            least = np.repeat(np.minimum.reduceat(rank, first), size)
            ended = least == never
            if ended.any():
                done_ids.append(ids[ended]), done_owner.append(owner[ended])
                ids, owner, rank, least = (x[~ended] for x in (ids, owner, rank, least))
                if not len(ids):
                    break
            hit = np.flatnonzero(rank == least)
            # Of overlapping places, as in a run of one letter, every second one is merged.
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            ids[hit] = rank[hit]
            kept = np.ones(len(ids), dtype=bool)
            kept[hit + 1] = False
            ids, owner = ids[kept], owner[kept]
        ids, owner = np.concatenate([*done_ids, ids]), np.concatenate([*done_owner, owner])
        order = np.argsort(owner, kind="stable")
        body, edges = ids[order].astype(np.int32).tobytes(), np.searchsorted(owner[order], np.arange(len(words) + 1)) * 4
        return [body[low:high] for low, high in zip(edges[:-1].tolist(), edges[1:].tolist())]


def _encode(merges: Merges):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = regex.compile(SPLIT_PATTERN).findall, {}
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [split(text or "") for text in part.column("text").to_pylist()]
                new = list({word for words in texts for word in words if word not in known})
                known.update(zip(new, merges.encode([word.encode() for word in new])))
                ids = [b"".join([known[word] for word in words]) for words in texts]
                edges = np.cumsum([0, *map(len, ids)]) // 4
                values = np.frombuffer(b"".join(ids), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))], names=[*part.schema.names, "ids"])
                if len(known) > REMEMBERED:
                    known = {}

    return encode


def _decode(ranks: dict[bytes, int]):
    tokens = sorted(ranks, key=ranks.get)
    by_id = np.full(max(ranks.values()) + 1, -1, dtype=np.int64)
    by_id[[ranks[t] for t in tokens]] = np.arange(len(tokens))
    sizes = np.array([len(t) for t in tokens])
    starts, body = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 64) for at in range(0, len(batch), 64)):
                ids = part.column("ids").fill_null([])
                token = by_id[ids.flatten().to_numpy(zero_copy_only=False)]
                if (token < 0).any():
                    raise ValueError("an id is not in the vocabulary")
                data = body[ranges(starts[token], sizes[token])]
                ends = np.concatenate([[0], np.cumsum(sizes[token])])
                edges = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])]
                decoded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded.cast(pa.binary())], names=[*part.schema.names, "decoded"])

    return decode


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each whole text, without special tokens.

    Null and empty texts have no ids.  An input column named ``ids`` is replaced.
    """
    rows = carry(docs, text=text_column)
    schema = f"text string, rest {rows.schema['rest'].dataType.simpleString()}, ids array<int>"
    return restore(rows.mapInArrow(_encode(Merges(ranks)), schema), docs, ["ids"], text=text_column)


def decode_ids(rows: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ids stand for; a null list gives none.

    An id outside the vocabulary is an error.  An input column named ``decoded`` is replaced.
    """
    carried = carry(rows, ids=ids_column)
    schema = f"ids array<int>, rest {carried.schema['rest'].dataType.simpleString()}, decoded binary"
    return restore(carried.mapInArrow(_decode(ranks), schema), rows, ["decoded"], ids=ids_column)
