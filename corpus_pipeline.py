"""Clean a corpus and pack it for training: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.frames import stored
from smogcast.llm.languages import UNKNOWN, identify_languages, train
from smogcast.llm.lines import remove_repeated_lines
from smogcast.llm.near_documents import group_near_duplicates
from smogcast.llm.packing import pack_documents
from smogcast.llm.substrings import remove_repeats


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows and documents without a letter; name the language where it is missing and any could be learned."""
    found = identify_languages(docs.distinct(), train(docs)).filter(F.col("text").rlike("\\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))).select(docs.columns)


def _shortened(found: DataFrame, docs: DataFrame, removed: str) -> DataFrame:
    """Documents with their new length; those that lost everything go."""
    left = found.filter((F.col(removed) == 0) | F.col("text").rlike("\\S"))
    lengths = {"n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return left.withColumns(lengths).select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus."""
    return _shortened(remove_repeated_lines(docs), docs, "n_removed")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return group_near_duplicates(docs).filter("kept").select(docs.columns)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus."""
    return _shortened(remove_repeats(docs), docs, "n_removed")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
