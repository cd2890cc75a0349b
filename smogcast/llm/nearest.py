"""Approximate nearest neighbours by inner product: inverted lists read by an adaptive dimension scan."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.llm.blocks import matrix, pack, unpack, usable
from smogcast.llm.frames import stored

#: Vectors that the lists' centres are fitted on and that give each query its first threshold.
SAMPLE = 8_192
#: Vectors that a list should have, and the most lists there may be.
LIST_ROWS, MOST_LISTS = 256, 4_096
#: Queries that read the lists together.
GROUP = 1_024
#: Rotated dimensions read before candidates are tested again.
STEP = 16
#: Deviations that a partial distance may stray before its candidate is abandoned.
DOUBT = 2.1


def _centres(sample: np.ndarray, lists: int) -> np.ndarray:
    centres = sample[:: max(1, len(sample) // lists)][:lists].copy()
    for _ in range(8):
        nearest = _lists(sample, centres)[:, 0]
        total, count = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(total, nearest, sample)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def _lists(vectors: np.ndarray, centres: np.ndarray, probes: int = 1) -> np.ndarray:
    """The nearest centres of each vector, nearest first."""
    near = vectors @ centres.T - (centres * centres).sum(axis=1) / 2
    return np.argmax(near, axis=1)[:, None] if probes == 1 else np.argsort(-near, axis=1)[:, :probes]


def _assign(centres: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = _lists(matrix(batch.column("vec")), centres)[:, 0]
                yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(batch), np.int64)), pa.array(own), batch.column("id"), batch.column("vec")], names=["one", "list", "id", "vec"])

    return assign


def _prepare(centres: np.ndarray, sample: np.ndarray, sample_ids: np.ndarray, k: int):
    """Give each query its nearest list and its neighbours within the sample, whose last score the k-th neighbour reaches at least."""

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1024) for at in range(0, len(batch), 1024)):
                vectors = matrix(part.column("vec"))
                scores = vectors @ sample.T
                scores[part.column("id").to_numpy()[:, None] == sample_ids[None, :]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                # Summed row by row like all scores, so that equal vectors get equal ones.
                scores = np.where(np.isinf(np.take_along_axis(scores, best, axis=1)), -np.inf, (vectors[:, None, :] * sample[best]).sum(axis=2))
                least = scores.min(axis=1) if best.shape[1] == k else np.full(len(part), -np.inf)
                count = np.arange(len(part) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.zeros(len(part), np.int64)), pa.array(np.argmax(vectors @ centres.T, axis=1)), part.column("id"), pa.array(least), pa.ListArray.from_arrays(count * best.shape[1], sample_ids[best].ravel()), pa.ListArray.from_arrays(count * best.shape[1], scores.ravel()), part.column("vec")],
                    names=["one", "near", "id", "least", "first_ids", "first_scores", "vec"],
                )

    return prepare


def _scan(queries: np.ndarray, rows: np.ndarray, least: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row whose inner product may reach the query's ``least``.

    Rows are read in blocks of rotated dimensions.  A random rotation spreads a distance evenly over
    them, so a part of it tells within known doubt whether the whole can still be short enough.
    """
    size = rows.shape[1]
    turned_q, turned_r = queries @ rotation, rows @ rotation
    # Equal scores lie at a distance that depends on both lengths.
    limit = (queries * queries).sum(1)[:, None] + (rows * rows).sum(1)[None, :] - 2 * least[:, None]
    limit = np.where(np.isnan(limit), np.inf, np.maximum(limit, 0))
    near = np.zeros(limit.shape)
    dense = True
    for low in range(0, size, STEP):
        high = min(size, low + STEP)
        a, b = turned_q[:, low:high], turned_r[:, low:high]
        doubt = (1 + DOUBT / np.sqrt(high)) ** 2 if high < size else 1 + 1e-9
        if dense:
            near += (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
            alive = near * (size / high) <= limit * doubt + 1e-9
            if high == size or alive.mean() < 1 / 32:
                q, r = np.nonzero(alive)
                near, limit, dense = near[q, r], limit[q, r], False
        else:
            gap = a[q] - b[r]
            near = near + (gap * gap).sum(1)
            alive = near * (size / high) <= limit * doubt + 1e-9
            q, r, near, limit = q[alive], r[alive], near[alive], limit[alive]
    return q, r


def _search(centres: np.ndarray, rotation: np.ndarray, probes: int, k: int):
    """The k best rows for each query of a group, over all blocks that a task reads beside the group."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, groups, best = len(rotation), {}, {}
        for pair in (batch.slice(at, 1) for batch in batches for at in range(len(batch))):
            group = pair.column("group")[0].as_py()
            if group not in groups:
                queries = unpack(pair.column("queries")[0].as_py(), size)
                near = queries @ centres.T
                probing = near >= np.partition(near, -probes, axis=1)[:, -probes, None]
                groups[group] = queries, pair.column("query_id").flatten().to_numpy(), pair.column("least").flatten().to_numpy(), probing
                best[group] = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            queries, query_ids, least, probing = groups[group]
            rows, ids, lists = unpack(pair.column("matrix")[0].as_py(), size), pair.column("id").flatten().to_numpy(), pair.column("list").flatten().to_numpy()
            found = [best[group]]
            edges = [0, *(np.flatnonzero(np.diff(lists)) + 1).tolist(), len(lists)]
            for low, high in zip(edges[:-1], edges[1:]):
                asking = np.flatnonzero(probing[:, lists[low]])
                if not len(asking):
                    continue
                q, r = _scan(queries[asking], rows[low:high], least[asking], rotation)
                q, r = asking[q], r + low
                other = query_ids[q] != ids[r]
                q, r = q[other], r[other]
                # Summed row by row, so that equal vectors get equal scores wherever they lie.
                found += [(q[at : at + 65536], ids[r[at : at + 65536]], (queries[q[at : at + 65536]] * rows[r[at : at + 65536]]).sum(axis=1)) for at in range(0, len(q), 65536)]
            q, near_ids, scores = (np.concatenate(part) for part in zip(*found))
            order = np.lexsort((near_ids, -scores, q))
            q, near_ids, scores = q[order], near_ids[order], scores[order]
            new = np.ones(len(q), dtype=bool)
            new[1:] = (np.diff(q) != 0) | (np.diff(near_ids) != 0) | (np.diff(scores) != 0)
            q, near_ids, scores = q[new], near_ids[new], scores[new]
            kept = np.arange(len(q)) - np.searchsorted(q, q) < k
            best[group] = q[kept], near_ids[kept], scores[kept]
        for group, (q, near_ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(groups[group][1][q]), pa.array(near_ids), pa.array(scores)], names=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 20, probe_share: float = 0.75) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product, in double precision.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  Every
    vector is in the index.  A query reads the lists nearest to it, ``probe_share`` of all; a share of
    1 and a larger ``DOUBT`` approach the exact answer.

    A query never finds the row of its own id.  Left out are rows with a null id and vectors that are
    null, empty, zero, hold null or non-finite numbers, or differ in length from most.  A repeated row
    is found once.
    """
    spark = vectors.sparkSession
    take = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vec")]
    rows = vectors.select(take).filter(F.col("id").isNotNull() & usable("vec"))
    found_schema = "query_id long, vec_id long, score double"
    sizes = rows.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vec") == sizes["size"])
    asked = queries.select(take).filter(F.col("id").isNotNull() & usable("vec") & (F.size("vec") == sizes["size"]))
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    sample, sample_ids = np.stack(picked["vec"]).astype(float), picked["id"].to_numpy()
    centres = _centres(sample, int(min(MOST_LISTS, len(sample), max(1, sizes["count"] // LIST_ROWS))))
    probes = max(1, int(np.ceil(probe_share * len(centres))))
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(sizes["size"], sizes["size"])))[0]

    lists = stored(pack(rows.mapInArrow(_assign(centres), "one long, list long, id long, vec array<double>"), ["one"], ["list", "id"]), "lists")
    prepared = asked.mapInArrow(_prepare(centres, sample, sample_ids, k), "one long, near long, id long, least double, first_ids array<long>, first_scores array<double>, vec array<double>")
    groups = stored(pack(prepared, ["one"], ["near", "id"], values=sizes["size"] * GROUP).withColumn("group", F.monotonically_increasing_id()), "queries")

    # Each group of queries reads the stored lists by itself, so no vector is shuffled once for every group.
    # The more groups there are, the fewer tasks share the lists for one.
    count = max(1, groups.count())
    readers = -(-2 * spark.sparkContext.defaultParallelism // count)
    beside = groups.select("group", "least", F.col("id").alias("query_id"), F.col("matrix").alias("queries")).repartition(count)
    pairs = lists.drop("one").coalesce(readers).hint("shuffle_replicate_nl").crossJoin(beside)
    found = pairs.mapInArrow(_search(centres, rotation, probes, k), found_schema)
    first = groups.select(F.explode(F.arrays_zip(F.col("id").alias("query_id"), "first_ids", "first_scores")).alias("q"))
    first = first.select("q.query_id", F.explode(F.arrays_zip(F.col("q.first_ids").alias("vec_id"), F.col("q.first_scores").alias("score"))).alias("v")).select("query_id", "v.*").filter("score > double('-infinity')")
    found = found.union(first).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
