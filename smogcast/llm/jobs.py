"""Jobs over the ``documents``, ``embeddings`` and ``conversations`` tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm import byte_pairs, copies, languages, lines, near_documents, near_vectors, nearest, packing, shards, substrings, vector_codes, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as part of an earlier 20-word passage, and a digest of the rest."""
    found = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=20)
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: shingles, group of near-duplicates at similarity 0.85, and whether it is the group's first."""
    found = near_documents.group_near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: links to others of its label at cosine 0.98, its group, and whether it is the group's first."""
    found = near_vectors.group_near_vectors(_table(spark, folder, "embeddings"), least=0.98)
    return found.select("vec_id", "n_links", "component_id", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth id."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's random shard and slot among 16 shards with equal numbers of rows."""
    placed = shards.shuffle_into_shards(_table(spark, folder, "documents").select("doc_id", "text"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens, with checksums of their ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), size=1024, end=0)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = languages.train(docs.filter(~F.col("held_out")))
    return languages.identify_languages(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = byte_pairs.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = ids.select("doc_id", "ids", F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"))
    decoded = byte_pairs.decode_ids(ids, ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines removed as repeats of earlier ones, and the text that is left."""
    return lines.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code of eight parts, its error, that of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(_table(spark, folder, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
    return codes.withColumn("codebooks_sha256", F.lit(books.sha256()))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's whitened coordinates along the four leading components, with figures on the fit."""
    vectors = _table(spark, folder, "embeddings")
    fit = whitening.fit_whitening(vectors, components=4, scale=256)
    rows = whitening.whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(share)) for share in (fit.explained if fit else [])]).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fit.count if fit else None).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error if fit else None).cast("double").alias("identity_error"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, ignoring the case of A to Z, and whether it is the one that stays."""
    return copies.find_copies(_table(spark, folder, "documents"))
