"""Find near-duplicate documents by the similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.components import connected_components
from smogcast.llm.frames import carry, restore, stored, text_key
from smogcast.llm.shingles import shingle_sets, sketches
from smogcast.llm.words import mix, slices

#: Bands of sketch values.  A pair at similarity 0.8 misses all of them once in 10,000 times, at 0.85 once in a million.
BANDS, BAND_ROWS = 24, 5
BINS = BANDS * BAND_ROWS
#: How far the estimate from the sketches may fall below the wanted similarity before the sets are compared: over four deviations.
SLACK = 0.16
#: Members of a bucket that are compared with each other at once, and the bytes of their texts.
BLOCK_ROWS, BLOCK_BYTES = 1024, 1 << 21


def _bucket_hashes(sketch: np.ndarray) -> np.ndarray:
    """For every band a bucket, and a finer one that the next band shares."""
    bands = np.zeros((len(sketch), BANDS), dtype=np.uint64)
    for row in range(BAND_ROWS):
        bands = mix(bands * np.uint64(3) + sketch[:, row::BAND_ROWS])
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
    return np.concatenate([bands, mix(bands * np.uint64(3) + np.roll(bands, -1, axis=1))], axis=1)


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, first = shingle_sets(part.column("text"), size)
                count = np.diff(first)
                sketch = sketches(values, first, BINS)
                # Sums of two hashes of all shingles stand for the whole set.
                prints = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(salt)))])[first]) for salt in (0, 77)]
                short = np.ascontiguousarray(sketch.astype(np.uint16))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("key"), pa.array(count.astype(np.int64)), *[pa.array(p.view(np.int64)) for p in prints],
                     pa.array([row.tobytes() for row in short], pa.binary()), pa.FixedSizeListArray.from_arrays(_bucket_hashes(sketch).view(np.int64).ravel(), 2 * BANDS).cast(pa.list_(pa.int64()))],
                    names=["id", "key", "n_shingles", "print1", "print2", "sketch", "buckets"],
                )

    return describe


def _alike(least: float):
    """Keep pairs whose sketches agree in at least this share of values."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(len(batch), BINS) for c in ("sketch", "other_sketch"))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))

    return alike


def _confirm(size: int, percent: int):
    """Keep pairs whose whole sets reach the similarity."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                (a, first_a), (b, first_b) = (shingle_sets(part.column(c), size) for c in ("text", "other_text"))
                both = np.array([len(np.intersect1d(a[first_a[i] : first_a[i + 1]], b[first_b[i] : first_b[i + 1]], assume_unique=True)) for i in range(len(part))], dtype=np.int64)
                either = np.diff(first_a) + np.diff(first_b) - both
                yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * either))

    return confirm


def _join_groups(size: int, percent: int):
    """Links that join different groups among the members of one block of a bucket, or between those of two."""

    def join(block: pa.Table) -> pa.Table:
        node, root, part, band, low, high = (block.column(c).to_numpy() for c in ("node", "root", "part", "band", "low", "high"))
        values, first = shingle_sets(block.column("text").combine_chunks(), size)
        count, sketch = np.diff(first), sketches(values, first, BINS)
        short, root, links = sketch.astype(np.uint16), root.copy(), []
        for a in range(len(node) - 1):
            rest = slice(a + 1, None)
            fits = (root[rest] != root[a]) & ((part[rest] != part[a]) == (low[0] != high[0]))
            fits &= 100 * np.minimum(count[rest], count[a]) >= percent * np.maximum(count[rest], count[a])
            others = np.flatnonzero(fits) + a + 1
            alike = np.count_nonzero(short[others] == short[a], axis=1)
            near = alike >= (percent / 100 - SLACK) * BINS
            others, alike = others[near], alike[near]
            # A pair that shares several buckets is compared in the first.
            shared = (sketch[others] == sketch[a]).reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1) == band[0]
            for b in others[shared][np.argsort(-alike[shared], kind="stable")]:
                if root[a] != root[b]:
                    both = len(np.intersect1d(values[first[a] : first[a + 1]], values[first[b] : first[b + 1]], assume_unique=True))
                    if 100 * both >= percent * (count[a] + count[b] - both):
                        root[root == root[b]] = root[a]
                        links.append((node[a], node[b]))
        found = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return join


def _shared_buckets(sets: DataFrame) -> DataFrame:
    places = sets.select("node", F.posexplode("buckets").alias("band", "bucket"))
    buckets = places.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    return stored(places.join(buckets, "bucket"), "buckets")


def _candidates(places: DataFrame) -> DataFrame:
    """Pair the members of each bucket with its most popular one only.

    Popularity is the number of others met in all buckets.  The original of many edited copies
    meets the most, and copies often resemble it and not each other.  Finer buckets have centres of
    their own, for copies that resemble each other more than the original.
    """
    popular = places.groupBy("node").agg(F.sum("members").alias("met"))
    centres = places.join(popular, "node").groupBy("bucket").agg(F.min_by("node", F.struct(-F.col("met"), "node")).alias("a"))
    return places.join(centres, "bucket").filter("node <> a").select("a", F.col("node").alias("b")).distinct()


def _divided(places: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several groups, where pairs without the centre are not compared yet.

    Whoever shares a finer bucket shares a coarse one too, so these are enough.
    """
    rooted = places.filter(f"members > 2 and band < {BANDS}").join(groups, "node", "left").select("bucket", "band", "node", F.coalesce("root", "node").alias("root"))
    several = rooted.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least <> most").select("bucket")
    return stored(rooted.join(several, "bucket"), "divided")


def _blocks(members: DataFrame, pool: DataFrame) -> DataFrame:
    """Deal each bucket's members into parts of bounded size, and bring every two parts together as a block."""
    sized = members.join(pool.select("node", F.octet_length("text").alias("bytes")), "node")
    parts = sized.groupBy("bucket").agg(F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("bytes") / BLOCK_BYTES)).alias("parts"))
    dealt = members.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.select("bucket", "band", "node", "root", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return dealt.join(pool, "node")


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles overlap by at least ``percent`` of their union.

    All rows return with ``n_shingles`` (size of the set), ``component_id`` (smallest id reachable
    by such links, its own included) and ``kept`` (true for that one); input columns of these names
    are replaced.

    A text shorter than a shingle is one shingle of all its words.  Null texts and texts without
    words are linked with nothing.  Among rows that share an id all are kept if that id is, so drop
    repeated rows first.  A row with a null id is kept only if its group has no id at all.
    """
    texts = carry(docs, id=id_column, text=text_column).withColumn("key", text_key())
    id_type = docs.schema[id_column].dataType.simpleString()
    described = stored(
        texts.select("id", "key", "text").mapInArrow(_describe(shingle_words), f"id {id_type}, key long, n_shingles long, print1 long, print2 long, sketch binary, buckets array<long>"),
        "sketches",
    )
    prints = ["n_shingles", "print1", "print2"]
    # Equal sets are one node, however many documents have them.
    sets = described.filter("n_shingles > 0").groupBy(*prints).agg(F.min(F.struct("key", "sketch", "buckets")).alias("one"), F.min("id").alias("least_id"))
    sets = stored(sets.select(*prints, "least_id", "one.*", F.monotonically_increasing_id().alias("node")), "sets")

    places = _shared_buckets(sets)
    sketch = sets.select("node", "sketch", "n_shingles")
    pairs = (
        _candidates(places)
        .join(sketch.withColumnRenamed("node", "a"), "a")
        .join(sketch.select(F.col("node").alias("b"), F.col("sketch").alias("other_sketch"), F.col("n_shingles").alias("other_n")), "b")
        .filter(f"100 * least(n_shingles, other_n) >= {percent} * greatest(n_shingles, other_n)")
        .select("a", "b", "sketch", "other_sketch")
        .mapInArrow(_alike(percent / 100 - SLACK), "a long, b long")
    )
    pairs = stored(pairs, "pairs")

    def texts_of(nodes: DataFrame) -> DataFrame:
        wanted = nodes.distinct().join(sets.select("node", "key"), "node")
        return stored(wanted.join(texts.select("key", "text"), "key").groupBy("node").agg(F.first("text").alias("text")), "texts")

    pool = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
    links = pairs.join(pool.withColumnRenamed("node", "a"), "a").join(pool.select(F.col("node").alias("b"), F.col("text").alias("other_text")), "b").mapInArrow(_confirm(shingle_words, percent), "a long, b long")

    # Members whose link to the centre fails may be linked with each other or with the centre's group.
    roots = connected_components(links)
    divided = _divided(places, roots)
    if not divided.isEmpty():
        blocks = _blocks(divided, texts_of(divided.select("node")))
        more = blocks.groupBy("bucket", "low", "high").applyInArrow(_join_groups(shingle_words, percent), "a long, b long")
        roots = connected_components(more.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    groups = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = groups.join(least, "root").select(*prints, "component_id")
    result = described.select("id", "key", *prints).join(found, prints, "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
    result = result.select(F.col("id").alias("own_id"), F.col("key").alias("own_key"), "n_shingles", "component_id").distinct()
    result = texts.join(result, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("key") == F.col("own_key")))
    return restore(result.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))), docs, ["n_shingles", "component_id", "kept"], id=id_column, text=text_column)
