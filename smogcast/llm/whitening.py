"""Whiten vectors along their leading principal components, which spectrum slicing finds and numbers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.frames import carry, stored
from smogcast.llm.whole_numbers import as_whole_numbers, matrix, summed

EPSILON = np.finfo(float).eps


def eigenvalues_above(symmetric: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of an LDLᵀ factorisation of the shifted matrix.

    By Sylvester's law the pivots have the signs of the eigenvalues.  Where the diagonal is weak a
    block of two rows is the pivot; it has one positive and one negative eigenvalue.
    """
    left, above = symmetric - shift * np.eye(len(symmetric)), 0
    while len(left):
        diagonal = np.abs(left.diagonal())
        others = np.abs(left - np.diag(left.diagonal()))
        row, column = np.unravel_index(others.argmax(), others.shape)
        pivot = [diagonal.argmax()] if diagonal.max() >= 0.64 * others[row, column] else [row, column]
        block = left[np.ix_(pivot, pivot)]
        if not block.any():
            return above  # all that is left is zero
        above += int(len(pivot) == 2 or block[0, 0] > 0)
        rest = np.delete(np.arange(len(left)), pivot)
        side = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return above


def leading_eigenpairs(symmetric: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a matrix without negative ones, falling, and their unit eigenvectors as rows.

    Counts at trial shifts narrow an interval until it holds the eigenvalue of that number alone.
    Rayleigh quotient iteration then converges from inside it; a quotient that leaves the interval
    belongs to another number, so the interval is halved and the iteration starts anew.  Equal
    eigenvalues get any vectors at right angles to each other.
    """
    size, top = len(symmetric), float(np.trace(symmetric))
    if not top:
        return np.zeros(min(wanted, size)), np.eye(size)[:wanted]
    precise = 4 * size * EPSILON * top
    values, vectors = [], np.zeros((0, size))
    for number in range(1, min(wanted, size) + 1):
        low, high, start = -precise, top + precise, np.random.default_rng(number).normal(size=size)
        counts = {low: size, high: 0}
        while True:
            alone = counts[low] == number and counts[high] == number - 1
            if alone or high - low <= precise:
                quotient, vector = (low + high) / 2, start
                for _ in range(12):
                    # The shift may be an eigenvalue to the last digit; a nudge keeps the system solvable.
                    vector = np.linalg.solve(symmetric - (quotient + EPSILON * top / 8 + np.finfo(float).tiny) * np.eye(size), vector)
                    for _ in range(2):
                        vector = vector / np.linalg.norm(vector)
                        vector = vector - vectors.T @ (vectors @ vector)
                    vector = vector / np.linalg.norm(vector)
                    quotient = float(vector @ symmetric @ vector)
                    if np.linalg.norm(symmetric @ vector - quotient * vector) <= precise / 4:
                        break
                if low - precise <= quotient <= high + precise or high - low <= precise:
                    break
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(symmetric, middle)
            low, high = (middle, high) if counts[middle] >= number else (low, middle)
        values.append(quotient)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass
class Whitening:
    """Statistics of the vectors that the components were fitted on."""

    scale: int
    count: int  #: Different vectors.
    sums: np.ndarray  #: Their sum in each dimension.
    values: np.ndarray  #: Variance along each component, falling.
    directions: np.ndarray  #: Components as unit rows.
    explained: np.ndarray  #: Share of all variance.
    identity_error: float | None  #: Largest entry by which the covariance of whitened vectors misses the identity.

    def centred(self, whole: np.ndarray) -> np.ndarray:
        return (self.count * whole - self.sums) / self.count

    def project(self, whole: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN along components without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.centred(whole) @ self.directions.T / np.where(self.values > 0, np.sqrt(np.maximum(self.values, 0)), np.nan)


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", components: int = 4, scale: int = 256) -> Whitening | None:
    """Learn the leading components of all different vectors, rounded down to ``1 / scale``.

    Every different vector counts once, however often it occurs.  Sums, the covariance and its check
    are each one pass over the stored different vectors; the driver sees matrices of the vectors'
    length only.  Returns None when no vector can be used.
    """
    whole, length = as_whole_numbers(carry(vectors, vec=vector_column).select("vec"), scale)
    if not length:
        return None
    different = stored(whole.distinct(), "different")
    tally = summed(different, lambda batch: np.append(len(batch), matrix(batch.column("vec")).sum(axis=0)), "long")
    fit = Whitening(scale, int(tally[0]), tally[1:], np.zeros(0), np.zeros((0, length)), np.zeros(0), None)

    def products(rows: np.ndarray) -> np.ndarray:
        return rows.T @ rows

    covariance = summed(different, lambda batch: products(fit.centred(matrix(batch.column("vec")))), "double").reshape(length, length) / fit.count
    total = float(np.trace(covariance))
    values, directions = leading_eigenpairs(covariance, components)
    values = np.where(values > length * EPSILON * total, values, 0.0)
    found = Whitening(scale, fit.count, fit.sums, values, directions, values / total if total else values, None)
    kept = int((values > 0).sum())
    if kept:
        white = summed(different, lambda batch: products(found.project(matrix(batch.column("vec")))[:, :kept]), "double")
        found.identity_error = float(np.abs(white.reshape(kept, kept) / fit.count - np.eye(kept)).max())
    return found


def whiten(vectors: DataFrame, fit: Whitening | None, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whitened coordinates of all vectors: the id column, ``deviation`` and ``whitened``, one number for each component.

    ``deviation`` is the exact sum over dimensions of ``(n * x - S) ** 2``, of the whole numbers ``x``,
    the count ``n`` and the sums ``S`` of the fit; null where it exceeds 64 bits.  A component without
    variance gives null.

    Vectors that are null, empty, hold null or non-finite components or have an unusual length get
    no row.  Repeated rows get one each.  Other columns don't matter.  Without a fit nothing is returned.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    rows = carry(vectors, id=id_column, vec=vector_column).select("id", "vec")
    rows = as_whole_numbers(rows, fit.scale)[0] if fit else rows.limit(0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            whole = matrix(batch.column("vec"))
            apart = fit.count * whole - fit.sums
            if float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2**62:
                deviation = (apart * apart).sum(axis=1).tolist()
            else:
                deviation = [d if d < 2**63 else None for d in (apart.astype(object) ** 2).sum(axis=1)]
            white = fit.project(whole)
            edges = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            white = pa.ListArray.from_arrays(edges, pa.array(white.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(deviation, pa.int64()), white], names=["id", "deviation", "whitened"])

    return rows.mapInArrow(project, f"id {kind}, deviation long, whitened array<double>").withColumnRenamed("id", id_column)
