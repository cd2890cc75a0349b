"""Find exact copies of texts; those copied most are settled without a shuffle."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.llm.frames import carry, restore, stored


def _digest(text: str) -> Column:
    """SHA-256 of a text whose letters A to Z are lower-cased, in hex."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", share: float = 0.0001) -> DataFrame:
    """Group texts that are equal but for the case of the letters A to Z; the row with the largest id stays.

    Returns for each row the id column, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256``.  Only digests are shuffled, never texts.  One pass of Misra-Gries
    counting finds every digest that more than ``share`` of all rows have.  Their exact counts and
    largest ids, at most ``1 / share`` rows, are broadcast, so these groups never meet in a task;
    all others are shuffled by digest.

    A null text counts as empty, and empty texts are copies of each other.  Rows repeated with
    their id count in ``group_size`` and share one result.  An empty table gives an empty result.
    """
    digests = stored(carry(docs, id=id_column, text=text_column).select("id", _digest("text").alias("digest")), "digests")
    frequent = digests.freqItems(["digest"], share).select(F.explode("digest_freqItems").alias("digest"))
    winners = digests.join(F.broadcast(frequent), "digest").groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    marked = digests.join(F.broadcast(stored(winners, "winners")), "digest", "left")
    alike = Window.partitionBy("digest")
    rest = marked.filter("group_size is null").withColumns({"keep_id": F.max("id").over(alike), "group_size": F.count("*").over(alike)})
    return marked.filter("group_size is not null").unionByName(rest).select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def remove_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", share: float = 0.0001) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`find_copies` keeps; of a repeated row one stays."""
    kept = find_copies(docs, id_column, text_column, share).filter("kept").select(F.col(id_column).alias("kept_id"), "text_sha256")
    rows = carry(docs, id=id_column, text=text_column).withColumn("digest", _digest("text"))
    left = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
    return restore(left.dropDuplicates(["id", "digest"]), docs, **{"id": id_column, "text": text_column})
