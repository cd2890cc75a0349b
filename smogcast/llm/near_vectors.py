"""Link vectors of one label whose cosine reaches a threshold, by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.blocks import matrix, pack, unpack, usable
from smogcast.llm.components import connected_components
from smogcast.llm.frames import carry, restore, stored

#: Vectors that the principal axes are fitted on.  The axes decide how much is skipped, never what is found.
SAMPLE = 4_000
#: Leading axes that are cut into cells.
AXES = 4
#: Vectors of a part that is no longer halved but multiplied.
TILE = 256


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For every length of vectors the leading axes of a bounded sample."""
    sample: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vec"), "vec").select("vec").limit(SAMPLE).toLocalIterator():
        sample.setdefault(len(row.vec), []).append(row.vec)
    return {size: np.linalg.eigh(np.array(v).T @ np.array(v))[1][:, ::-1][:, :AXES] for size, v in sample.items()}


def _lead(unit: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    """Coordinates on the leading axes.  These are orthonormal, so distances there are never too long."""
    size = unit.shape[1]
    lead = unit @ axes.get(size, np.eye(size)[:, :AXES])
    return np.pad(lead, ((0, 0), (0, AXES - lead.shape[1])))


def _place(axes: dict[int, np.ndarray], reach: float):
    """Scale vectors to length one and name their grid cell on every leading axis."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = matrix(part.column("vec"))
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
                cells = np.floor(_lead(unit, axes) / reach).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("label", "size", "node", "times")] + [pa.array(c) for c in cells.T] + [pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * int(size), unit.ravel())],
                    names=["label", "size", "node", "times", *[f"cell{k}" for k in range(AXES)], "vec"],
                )

    return place


def _join(a: np.ndarray, b: np.ndarray, lead_a: np.ndarray, lead_b: np.ndarray, least: float, reach: float, at: tuple[int, int] = (0, 0)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Halve two intervals of the grid order until they are provably distant or small, then multiply."""
    gap = np.maximum(0, np.maximum(lead_a.min(0) - lead_b.max(0), lead_b.min(0) - lead_a.max(0)))
    if np.sqrt((gap * gap).sum()) > reach * (1 + 1e-9):
        return
    if len(a) <= TILE and len(b) <= TILE:
        i, j = np.nonzero(a @ b.T >= least)
        yield i + at[0], j + at[1]
        return
    half_a, half_b = (len(x) // 2 if len(x) > TILE else 0 for x in (a, b))
    for low_a, high_a in ((0, half_a), (half_a, len(a))):
        for low_b, high_b in ((0, half_b), (half_b, len(b))):
            if high_a > low_a and high_b > low_b:
                yield from _join(a[low_a:high_a], b[low_b:high_b], lead_a[low_a:high_a], lead_b[low_b:high_b], least, reach, (at[0] + low_a, at[1] + low_b))


def _forest(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """The least member that each of ``size`` nodes reaches by the pairs, so that links within a tile shrink to one for each node."""
    root = np.arange(size)
    while True:
        new = root.copy()
        np.minimum.at(new, i, root[j])
        np.minimum.at(new, j, root[i])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link(axes: dict[int, np.ndarray], least: float, reach: float):
    """For two blocks, how many vectors each vector is linked with there, and links that connect what is connected."""

    def link(pair: pa.Table) -> pa.Table:
        row = pair.to_pylist()[0]
        a, b = unpack(row["matrix_a"], row["size"]), unpack(row["matrix_b"], row["size"])
        same = row["a"] == row["b"]
        nodes = np.concatenate([row["node_a"], row["node_b"]]).astype(np.int64)
        times_a, times_b = np.array(row["times_a"], dtype=np.int64), np.array(row["times_b"], dtype=np.int64)
        links = np.zeros(len(a) + len(b), dtype=np.int64)
        edges = [np.zeros((0, 2), dtype=np.int64)]
        for i, j in _join(a, b, _lead(a, axes), _lead(b, axes), least, reach):
            if same:
                i, j = i[i != j], j[i != j]
            if len(i):
                np.add.at(links, i, times_b[j])
                if not same:
                    np.add.at(links, j + len(a), times_a[i])
                both, place = np.unique(np.concatenate([nodes[i], nodes[j + len(a)]]), return_inverse=True)
                root = _forest(place[: len(i)], place[len(i) :], len(both))
                edges.append(np.stack([both, both[root]], axis=1)[root != np.arange(len(both))])
        found, edge = np.flatnonzero(links), np.unique(np.concatenate(edges), axis=0)
        return pa.table({"node": np.concatenate([nodes[found], edge[:, 0]]), "links": pa.array(np.concatenate([links[found], np.zeros(len(edge), np.int64)])), "other": pa.array([None] * len(found) + edge[:, 1].tolist(), pa.int64())})

    return link


def _near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks whose ranges of cells lie within one cell of each other on every leading axis."""
    bounds = [f"{end}{k}" for k in range(AXES) for end in ("low", "high")]
    spans = blocks.select("label", "size", "block", *[F.array_min(f"cell{k}").alias(f"low{k}") for k in range(AXES)], *[F.array_max(f"cell{k}").alias(f"high{k}") for k in range(AXES)])
    a = spans.select("label", "size", F.col("block").alias("a"), *[F.col(c).alias(f"a_{c}") for c in bounds], F.explode(F.sequence("low0", "high0")).alias("cell"))
    b = spans.select("label", "size", F.col("block").alias("b"), *bounds, F.explode(F.sequence(F.col("low0") - 1, F.col("high0") + 1)).alias("cell"))
    near = " and ".join(["a <= b", *[f"a_low{k} <= high{k} + 1 and low{k} <= a_high{k} + 1" for k in range(AXES)]])
    # Each block also meets the earlier ones, for its own cells reach one further on either side.
    return a.join(b, ["label", "size", "cell"]).filter(near).select("size", "a", "b").distinct()


def group_near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", least: float = 0.98) -> DataFrame:
    """Link vectors of equal label and length whose cosine, in double precision, is at least ``least``.

    All rows return with ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable, its own included) and ``kept`` (true for that one); input columns of these names are
    replaced.

    Rows without a label and vectors that are null, empty, zero or hold null or non-finite numbers
    are linked with nothing.  Repeated rows count as vectors of their own.  A row with a null id can
    link others but names no group.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    reach = float(np.sqrt(2 - 2 * least)) + 1e-7
    rows = carry(vectors, id=id_column, vec=vector_column, label=label_column)
    valid = rows.filter(F.col("label").isNotNull() & usable("vec")).withColumn("vec", F.col("vec").cast("array<double>")).withColumn("tag", F.col("label").cast("string"))
    distinct = valid.groupBy("tag", "vec").agg(F.count("*").alias("times"), F.min("id").alias("least_id"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    axes = _principal_axes(distinct)
    placed = distinct.select(F.xxhash64("tag").alias("label"), F.size("vec").cast("long").alias("size"), "node", "times", "vec")
    cells = [f"cell{k}" for k in range(AXES)]
    schema = f"label long, size long, node long, times long, {', '.join(f'{c} long' for c in cells)}, vec array<double>"
    blocks = stored(pack(placed.mapInArrow(_place(axes, reach), schema), ["label", "size"], cells).withColumn("block", F.monotonically_increasing_id()), "blocks")

    payload = blocks.select("block", "node", "times", "matrix")
    for side in "ab":
        named = payload.select(F.col("block").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("node", "times", "matrix")])
        pairs = named.join(_near_blocks(blocks, reach) if side == "a" else pairs, side)
    found = stored(pairs.groupBy("a", "b").applyInArrow(_link(axes, least, reach), "node long, links long, other long"), "links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.filter("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    nodes = distinct.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = nodes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    nodes = nodes.join(groups, "root").select(F.col("tag").alias("own_tag"), F.col("vec").alias("own_vec"), (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), "component_id")
    usable_vec = F.when(F.col("label").isNotNull() & usable("vec"), F.col("vec").cast("array<double>"))
    result = rows.withColumn("same", usable_vec).join(nodes, (F.col("label").cast("string") == F.col("own_tag")) & (F.col("same") == F.col("own_vec")), "left")
    result = result.withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("long"))).withColumn("component_id", F.when(F.col("own_tag").isNull(), F.col("id")).otherwise(F.col("component_id")))
    return restore(result.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))), vectors, ["n_links", "component_id", "kept"], id=id_column, vec=vector_column, label=label_column)
