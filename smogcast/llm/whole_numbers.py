"""Vectors of whole numbers, and sums of arrays over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_whole_numbers(vectors: DataFrame, scale: int, vector: str = "vec") -> tuple[DataFrame, int]:
    """Replace each component ``c`` by ``floor(scale * c)``; return the rows and the vectors' length.

    Rows whose vector is null, empty, holds null or non-finite components or has another length
    than most vectors (the longer on ties) are dropped.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.filter(finite & (F.size(vector) > 0))
    lengths = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return rows.filter(F.size(vector) == length).withColumn(vector, whole), length


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of 64-bit whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The element-wise sum of the arrays that ``part`` makes of each batch; ``kind`` is ``long`` or ``double``.

    Each task sends one array on, and Spark adds them by position; only the sum reaches the driver.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if len(batch):
                found = part(batch) if found is None else found + part(batch)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], names=["position", "value"])

    sums = rows.mapInArrow(total, f"position long, value {kind}").groupBy("position").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("position").collect()], dtype=np.int64 if kind == "long" else np.float64)
