"""Shuffle a corpus uniformly into shards of exactly known sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.llm.frames import carry, restore, text_key

#: Above this many rows a library draw loses precision, and binomial draws are matched instead.
_LARGE = 10**9


def _draw(random: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows, drawn without replacement, are good."""
    if good + bad < _LARGE:
        return int(random.hypergeometric(good, bad, taken))
    share = taken / (good + bad)
    while True:  # two binomial counts that happen to sum to ``taken`` are spread like the answer
        a, b = random.binomial(good, share, 4096), random.binomial(bad, share, 4096)
        hits = np.flatnonzero(a + b == taken)
        if len(hits):
            return int(a[hits[0]])


def communication_matrix(parts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard, drawn as a uniform shuffle would send them.

    Every row sums to the part's size, and the columns' sums are at most one apart.
    """
    random = np.random.default_rng(seed)
    total = sum(parts)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = np.zeros((len(parts), shards), dtype=np.int64)
    for part, left in enumerate(parts):
        rest = sum(room)
        for shard in range(shards):
            rest -= room[shard]
            sent = _draw(random, room[shard], rest, left) if left else 0
            matrix[part, shard] = sent
            room[shard] -= sent
            left -= sent
    return matrix


def shuffle_into_shards(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = 16, seed: int = 0) -> DataFrame:
    """Give every row a random ``shard`` from 0 and ``slot``, its place there, counted from 0 without gaps.

    Shards differ by one row at most.  One seed gives one result for the same rows and the same number
    of shuffle partitions.  The driver only sees a count for each partition and shard.  All columns
    return; input columns named ``shard`` and ``slot`` are replaced.  Nulls and repeated rows are
    placed like all others, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = carry(docs, id=id_column, text=text_column)
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "id", text_key())).withColumn("part", F.pmod("order", F.lit(parts)).cast("int"))
    counts = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    sent = communication_matrix([counts.get(p, 0) for p in range(parts)], shards, seed)
    upto = spark.createDataFrame([(p, [int(x) for x in np.cumsum(sent[p])]) for p in range(parts)], "part int, upto array<long>")

    # Within a part the rows are in random order: the first go to shard 0, the next to shard 1, ...
    place = F.row_number().over(Window.partitionBy("part").orderBy("order"))
    placed = rows.withColumn("place", place).join(F.broadcast(upto), "part")
    placed = placed.withColumn("shard", F.size(F.filter("upto", lambda last: last < F.col("place")))).drop("upto", "place", "part")
    # A second random order rules within the shard; ranges of it let many tasks number one shard.
    ranges = max(1, parts // shards)
    placed = placed.withColumn("order", F.xxhash64(F.lit(seed + 1), "order")).withColumn("range", F.pmod(F.shiftrightunsigned("order", 20), F.lit(ranges)).cast("int"))
    sizes = sorted(tuple(r) for r in placed.groupBy("shard", "range").count().collect())
    starts, before = [], {}
    for shard, part, count in sizes:
        starts.append((shard, part, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + count
    starts = spark.createDataFrame(starts, "shard int, range int, start long")
    slot = F.row_number().over(Window.partitionBy("shard", "range").orderBy("order")) - 1
    placed = placed.withColumn("slot", slot).join(F.broadcast(starts), ["shard", "range"]).withColumn("slot", F.col("slot") + F.col("start"))
    return restore(placed, docs, ["shard", "slot"], id=id_column, text=text_column)
