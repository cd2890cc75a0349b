"""Vectors packed into blocks, so that joins move and multiply whole matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers in a block: 2 MB as doubles.
BLOCK_VALUES = 1 << 18


def usable(vector: str) -> Column:
    """True for vectors that are neither null, empty nor zero and hold only finite numbers."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def pack(rows: DataFrame, keys: list[str], order: list[str], vector: str = "vec", values: int = BLOCK_VALUES) -> DataFrame:
    """Put rows with equal integer ``keys`` that follow each other in ``order`` into blocks of bounded size.

    A block has its keys, an array for every other column, and ``matrix``, the vectors as doubles.
    Vectors with equal keys must have one length.  A large key fills many blocks in many tasks.
    """
    others = [c for c in rows.columns if c not in (*keys, vector)]
    kinds = {c: rows.schema[c].dataType.simpleString() for c in others}
    schema = ", ".join([f"{k} long" for k in keys] + [f"{c} array<{kinds[c]}>" for c in others] + ["matrix binary"])

    def build(part: pa.Table) -> pa.RecordBatch:
        part = part.combine_chunks()
        vectors = matrix(part.column(vector).combine_chunks())
        return pa.RecordBatch.from_arrays(
            [pa.array([part.column(k)[0].as_py()], pa.int64()) for k in keys]
            + [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(c).combine_chunks()) for c in others]
            + [pa.array([vectors.tobytes()], pa.binary())],
            names=[*keys, *others, "matrix"],
        )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            marks = np.stack([held.column(k).to_numpy() for k in keys])
            edges = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), len(held)]
            rest = 0
            for low, high in zip(edges[:-1], edges[1:]):
                size = max(1, values // len(held.column(vector)[low]))
                while high - low > size or (high < len(held) and low < high):
                    to = min(high, low + size)
                    yield build(held.slice(low, to - low))
                    low = to
                rest = low
            held = held.slice(rest)
        if held is not None and len(held):
            yield build(held)

    return rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).mapInArrow(fill, schema)


def unpack(row: dict, dimension: int) -> np.ndarray:
    """The vectors of a block that was collected as a Python row."""
    return np.frombuffer(row, dtype=np.float64).reshape(-1, dimension)
