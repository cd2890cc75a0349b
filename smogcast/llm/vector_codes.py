"""Compress vectors to short codes; metric trees over their parts speed up learning the codebooks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.frames import carry, stored
from smogcast.llm.whole_numbers import as_whole_numbers, matrix, summed

#: Vectors that share their trees, and points below which a ball isn't split.
BLOCK_ROWS, LEAF_ROWS = 4_096, 48


@dataclass
class Ball:
    """A node of a metric tree: its points, what they add up to, and a sphere around them."""

    points: np.ndarray  #: Row numbers in the block.
    total: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, Ball] | None = None


def _ball(values: np.ndarray, points: np.ndarray, halves: tuple[Ball, Ball] | None = None) -> Ball:
    total = halves[0].total + halves[1].total if halves else values[points].sum(axis=0)
    centre = total / len(points)
    return Ball(points, total, centre, float(np.sqrt(((values[points] - centre) ** 2).sum(axis=1).max())), halves)


def _anchored(values: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    """Deal points to about as many anchors as their root.

    Each new anchor is the point furthest from its own one.  It takes over the points that are
    nearer to it; those closer to their anchor than half the way between both can't be.
    """
    own = values[points].astype(float)
    anchors, owner, gap = [0], np.zeros(len(own), int), np.sqrt(((own - own[0]) ** 2).sum(axis=1))
    while len(anchors) < np.sqrt(len(own)) + 1 and gap.max() > 0:
        new = int(gap.argmax())
        apart = np.sqrt(((own[anchors] - own[new]) ** 2).sum(axis=1))
        unsure = np.flatnonzero(2 * gap >= apart[owner] * (1 - 1e-9))
        nearer = np.sqrt(((own[unsure] - own[new]) ** 2).sum(axis=1))
        taken = nearer < gap[unsure]
        owner[unsure[taken]], gap[unsure[taken]] = len(anchors), nearer[taken]
        anchors.append(new)
    return [points[owner == k] for k in range(len(anchors)) if (owner == k).any()]


def grow(values: np.ndarray, points: np.ndarray) -> Ball:
    """A metric tree built from the middle: anchors first, then up by merging near balls, then down inside each."""
    groups = _anchored(values, points) if len(points) > LEAF_ROWS else []
    if len(groups) < 2:
        return _ball(values, points)
    balls = [grow(values, group) for group in groups]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    reach = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) + radii[:, None] + radii
    np.fill_diagonal(reach, np.inf)
    for _ in range(len(balls) - 1):
        a, b = np.unravel_index(reach.argmin(), reach.shape)
        balls[a] = _ball(values, np.concatenate([balls[a].points, balls[b].points]), (balls[a], balls[b]))
        centres[a], radii[a] = balls[a].centre, balls[a].radius
        reach[b] = reach[:, b] = np.inf
        live = np.isfinite(reach[a])
        reach[a, live] = np.sqrt(((centres[live] - centres[a]) ** 2).sum(axis=1)) + radii[live] + radii[a]
        reach[:, a] = reach[a]
    return balls[a]


def _record(width: int) -> np.dtype:
    return np.dtype([("centre", "f8", (width,)), ("radius", "f8"), ("total", "i8", (width,)), ("low", "i4"), ("high", "i4"), ("left", "i4"), ("right", "i4")])


def flatten(root: Ball) -> tuple[np.ndarray, np.ndarray]:
    """A tree as one record per ball, which names its span in the returned order of points and its halves."""
    records, waiting = [], [(root, 0)]
    for number, (ball, low) in enumerate(waiting):
        halves = (-1, -1)
        if ball.halves:
            halves = (len(waiting), len(waiting) + 1)
            waiting += [(ball.halves[0], low), (ball.halves[1], low + len(ball.halves[0].points))]
        records.append((ball.centre, ball.radius, ball.total, low, low + len(ball.points), *halves))
    return np.array(records, dtype=_record(len(root.total))), root.points.astype(np.int32)


def assign(tree: np.ndarray, order: np.ndarray, values: np.ndarray, entries: np.ndarray, codes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sums and counts of the points nearest to each codebook entry, the lower entry on ties.

    Balls are visited from the root down, a level at a time.  Each inherits the entries that may be
    nearest to one of its points and drops those that can't be.  A ball with one entry left belongs
    to it wholly: its stored sum and count are added, and its points aren't looked at.  With
    ``codes`` given, each point's entry is written there.
    """
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    balls, open_ = np.zeros(1, int), np.ones((1, len(entries)), bool)
    while len(balls):
        at = tree[balls]
        gap = np.where(open_, np.sqrt(((at["centre"][:, None] - entries) ** 2).sum(axis=2)), np.inf)
        nearest = gap.min(axis=1, keepdims=True)
        open_ = gap <= (nearest + 2 * at["radius"][:, None]) * (1 + 1e-9) + 1e-6
        sole, leaf = open_.sum(axis=1) == 1, at["left"] < 0
        owner = open_[sole].argmax(axis=1)
        np.add.at(sums, owner, at["total"][sole])
        np.add.at(counts, owner, at["high"][sole] - at["low"][sole])
        if codes is not None:
            for entry, low, high in zip(owner, at["low"][sole], at["high"][sole]):
                codes[order[low:high]] = entry
        ends = np.flatnonzero(leaf & ~sole)
        if len(ends):
            points = np.concatenate([order[at["low"][k] : at["high"][k]] for k in ends])
            may = np.repeat(open_[ends], at["high"][ends] - at["low"][ends], axis=0)
            apart = ((values[points][:, None] - entries) ** 2).sum(axis=2)
            owner = np.where(may, apart, np.iinfo(np.int64).max).argmin(axis=1)
            np.add.at(sums, owner, values[points])
            counts += np.bincount(owner, minlength=len(entries))
            if codes is not None:
                codes[points] = owner
        deeper = ~leaf & ~sole
        balls, open_ = np.concatenate([at["left"][deeper], at["right"][deeper]]), np.tile(open_[deeper], (2, 1))
    return sums, counts


@dataclass
class Codebooks:
    """What :func:`compress` learned: ``entries[part, entry]`` are whole numbers, ``scale`` times the components."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Digest of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _blocks(parts: int):
    """Put rows into blocks with a metric tree for each part."""

    def build(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        values = matrix(rows.column("vec").combine_chunks())
        trees = [flatten(grow(part, np.arange(len(part)))) for part in np.split(values, parts, axis=1)]
        own = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(c).combine_chunks()) for c in ("id", "label")]
        return pa.RecordBatch.from_arrays(
            [pa.array([len(rows)]), *own, pa.array([values.tobytes()], pa.binary()), pa.array([[t.tobytes() for t, _ in trees]], pa.list_(pa.binary())), pa.array([[o.tobytes() for _, o in trees]], pa.list_(pa.binary()))],
            names=["rows", "id", "label", "vectors", "trees", "orders"],
        )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, new]) if held else new
            while len(held) >= BLOCK_ROWS:
                yield build(held.slice(0, BLOCK_ROWS))
                held = held.slice(BLOCK_ROWS)
        if held:
            yield build(held)

    return blocks


def _opened(block: dict, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tree, order and values of each part of a block."""
    values = np.frombuffer(block["vectors"], np.int64).reshape(block["rows"], -1)
    kind = _record(values.shape[1] // parts)
    for part, tree, order in zip(np.split(values, parts, axis=1), block["trees"], block["orders"]):
        yield np.frombuffer(tree, kind), np.frombuffer(order, np.int32), np.ascontiguousarray(part)


def compress(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> tuple[DataFrame, Codebooks]:
    """Replace each vector by the numbers of the codebook entries nearest to its ``parts`` consecutive parts.

    Components become whole numbers, ``floor(scale * c)``.  Each part has a codebook, which starts
    as that part of the vectors with the smallest ids.  Each of ``rounds`` rounds moves every entry to the mean,
    rounded down, of the parts nearest to it; an entry without any stays.  Rounds read stored metric
    trees of blocks of vectors, and only sums for each entry travel.

    Returns the codebooks and a row for each vector: the id column, ``code`` (two hex digits for each
    part), ``error`` (squared distances to the entries, in whole numbers) and ``label_error`` (``error``
    summed over rows with an equal label; null labels are one).

    Vectors that are null, empty, hold null or non-finite components or have an unusual length are
    dropped.  Repeated rows count each.  With fewer vectors than ``entries`` the codebooks are
    shorter; without any the result is empty.  The vectors' length must be a multiple of ``parts``.
    Distances are exact while components times ``scale`` stay below ``2 ** 29``.
    """
    types = {name: vectors.schema[column].dataType.simpleString() for name, column in (("id", id_column), ("label", label_column))}
    rows = carry(vectors, id=id_column, vec=vector_column, label=label_column).select("id", "label", "vec")
    rows, length = as_whole_numbers(rows, scale)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    blocks = stored(rows.mapInArrow(_blocks(parts), f"rows long, id array<{types['id']}>, label array<{types['label']}>, vectors binary, trees array<binary>, orders array<binary>"), "blocks")
    first = np.array([r["vec"] for r in rows.orderBy("id", "vec").limit(entries).collect()], dtype=np.int64)
    books = np.array(np.split(first.reshape(len(first), length), parts, axis=1)) if length else np.zeros((parts, 0, 0), np.int64)

    for _ in range(rounds if length else 0):

        def gathered(batch: pa.RecordBatch, books: np.ndarray = books) -> np.ndarray:
            total = np.zeros((parts, books.shape[1], books.shape[2] + 1), np.int64)
            for block in batch.to_pylist():
                for k, (tree, order, values) in enumerate(_opened(block, parts)):
                    sums, counts = assign(tree, order, values, books[k])
                    total[k] += np.column_stack([sums, counts])
            return total

        found = summed(blocks.select("rows", "vectors", "trees", "orders"), gathered, "long").reshape(parts, books.shape[1], -1)
        counts = found[:, :, -1:]
        books = np.where(counts > 0, found[:, :, :-1] // np.maximum(counts, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in enumerate(batch.select(["rows", "vectors", "trees", "orders"]).to_pylist()):
                codes, error = np.zeros((block["rows"], parts), np.uint8), np.zeros(block["rows"], np.int64)
                for k, (tree, order, values) in enumerate(_opened(block, parts)):
                    assign(tree, order, values, books[k], codes[:, k])
                    error += ((values - books[k][codes[:, k]]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[at].values, batch.column("label")[at].values, pa.array([code.tobytes().hex() for code in codes]), pa.array(error)], names=["id", "label", "code", "error"]
                )

    coded = stored(blocks.mapInArrow(encode, f"id {types['id']}, label {types['label']}, code string, error long"), "codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    coded = coded.join(errors, F.col("label").eqNullSafe(F.col("of")), "left")
    return coded.select(F.col("id").alias(id_column), "code", "error", "label_error"), Codebooks(books, scale)
