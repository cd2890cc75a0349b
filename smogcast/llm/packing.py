"""Tokenise documents and pack them into training sequences with little padding."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.llm.frames import carry, stored
from smogcast.llm.words import ranges, slices

#: How byte-level vocabularies cut a text into pieces that are encoded apart.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids that are packed together: 16 MB of them, some 4,000 sequences.
RUN_TOKENS = 1 << 22


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings of a vocabulary and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def plan_packs(histogram: dict[int, int], size: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place pieces into packs of ``size`` by the number of pieces of each length only.

    Lengths are placed longest first, each into the shortest pack so far if it fits there, else into
    a new one; only as many are opened as the pieces left of that length fill.  Equal packs are
    handled as one pattern with a count.  Returns, for runs of pieces of one length, ``(length, first rank, count, first sequence, offset)``, and the number of packs.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    slots, packs = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        room = size
        while left:
            while room >= length and not free[room]:
                room -= 1
            if room < length:
                first, count, room = packs, -(-left // (size // length)), size
                packs += count
            else:
                first, count = free[room].pop()
            taken = min(left, count)
            slots.append((length, rank, taken, first, size - room))
            free[room - length].append((first, taken))
            if count > taken:
                free[room].append((first + taken, count - taken))
            rank, left = rank + taken, left - taken
    return slots, packs


@dataclass
class Piece:
    """Tokens of one document that stay together."""

    document: object
    start: int
    ids: np.ndarray
    doc_tokens: int


def _placed(pieces: list[Piece], size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The pack and the offset of each piece, and the number of packs."""
    lengths = np.array([len(piece.ids) for piece in pieces])
    kinds, counts = np.unique(lengths, return_counts=True)
    slots, packs = plan_packs(dict(zip(kinds.tolist(), counts.tolist())), size)
    # Slots come longest first and by rank, as the sorted pieces do.
    ranked = np.argsort(-lengths, kind="stable")
    _, _, counts, first, offset = np.array(slots).T
    pack, at = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
    pack[ranked], at[ranked] = ranges(first, counts), np.repeat(offset, counts)
    return pack, at, packs


def _pack(ranks: dict[bytes, int], size: int, end: int):
    """Tokenise texts and pack each run of ``RUN_TOKENS`` ids; packs are numbered within the task."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        task, first, held, tokens = TaskContext.get().partitionId(), 0, [], 0

        def emit(kind: pa.DataType) -> pa.RecordBatch:
            nonlocal first, held, tokens
            packs, offsets, count = _placed(held, size)
            edges = pa.array(np.cumsum([0, *(len(piece.ids) for piece in held)]), pa.int32())
            columns = {
                "task": np.full(len(held), task), "id": pa.array([piece.document for piece in held], kind), "start": [piece.start for piece in held], "length": np.diff(edges),
                "ids": pa.ListArray.from_arrays(edges, np.concatenate([piece.ids for piece in held])), "ids_crc32": pa.array([zlib.crc32(piece.ids.astype("<u4")) for piece in held], pa.int64()),
                "doc_tokens": [piece.doc_tokens for piece in held], "pack": packs + first, "offset": offsets,
            }
            first, held, tokens = first + count, [], 0
            return pa.RecordBatch.from_pydict({name: values if isinstance(values, pa.Array) else pa.array(values, pa.int64()) for name, values in columns.items()})

        for batch in batches:
            kind = batch.schema.field("id").type
            for part in slices(batch, "text"):
                for document, text in zip(part.column("id").to_pylist(), part.column("text")):
                    ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), end], dtype=np.int32)
                    held += [Piece(document, start, ids[start : start + size], len(ids)) for start in range(0, len(ids), size)]
                    tokens += len(ids)
                if tokens >= RUN_TOKENS:
                    yield emit(kind)
        if held:
            yield emit(kind)

    return pack


def pack_documents(docs: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id", text_column: str = "text", size: int = 1024, end: int = 0) -> DataFrame:
    """Lay all documents out in sequences of at most ``size`` tokens, each document closed by the id ``end``.

    Documents longer than a sequence are cut; every token lies in one piece.  Returns a row for each
    piece: the id column, ``start`` (tokens of the document before it), ``length``, ``ids`` (its
    tokens), ``ids_crc32`` (checksum of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.  The vocabulary is read from ``ranks_path`` on the driver,
    by default from ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.

    Each task packs its own documents, some ``RUN_TOKENS`` ids at a time, so tokens are never
    shuffled and memory doesn't grow.  Only the last packs of a run can be poorly filled.  Sequences
    are then numbered through from the number of packs of every task.

    A null text counts as empty and takes one token.  Repeated rows are packed each.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = carry(docs, id=id_column, text=text_column).select("id", "text")
    schema = f"task long, id {id_type}, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, pack long, offset long"
    packed = stored(texts.mapInArrow(_pack(ranks, size, end), schema), "packs")
    # One row for each task.
    packs = packed.groupBy("task").agg((F.max("pack") + 1).alias("packs"))
    before = F.sum("packs").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    first = packs.select("task", F.coalesce(before, F.lit(0)).alias("first"))
    numbered = packed.join(F.broadcast(first), "task").withColumn("sequence_id", F.col("first") + F.col("pack"))
    return numbered.select(F.col("id").alias(id_column), "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset")
