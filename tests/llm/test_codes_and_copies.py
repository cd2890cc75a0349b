"""Exact copies, whitening and vector codes against plain computations."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from smogcast.llm import copies, jobs, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _vectors(rows: int = 900, length: int = 16) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7)
    vectors = (draw.normal(size=(rows, length)) * np.linspace(0.3, 0.02, length)).astype(np.float32)
    vectors[rows // 2 :: 3] = vectors[1]  # one common vector
    return vectors, draw.integers(0, 4, rows)


def _odd(first: int, length: int = 16) -> list[tuple]:
    return [(first, None, 1, ""), (first + 1, [float("nan")] * length, 1, ""), (first + 2, [None, *[1.0] * (length - 1)], 1, ""), (first + 3, [float("inf")] * length, 1, ""), (first + 4, [], 1, ""), (first + 5, [1.0, 2.0], 1, "")]


def _table(spark, vectors, labels, odd=True):
    rows = [(k, v.tolist(), None if n == 3 else int(n), "clash") for k, (v, n) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows + (_odd(len(rows), vectors.shape[1]) if odd else []), SCHEMA)


def _plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    whole = np.floor(vectors.astype(float) * scale).astype(np.int64)
    cut = np.array(np.split(whole, parts, axis=1))
    books = cut[:, :entries].copy()
    for turn in range(rounds + 1):
        apart = ((cut[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if turn < rounds:
            for part in range(parts):
                for entry in range(books.shape[1]):
                    own = cut[part][codes[part] == entry]
                    if len(own):
                        books[part, entry] = own.sum(axis=0) // len(own)
    return books, codes.T, apart.min(axis=2).sum(axis=0)


@pytest.mark.parametrize(("rows", "parts", "entries"), [(900, 8, 16), (900, 2, 7), (5, 8, 16)])
def test_vector_codes_equal_plain_k_means(spark, monkeypatch, rows, parts, entries):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 300)
    vectors, labels = _vectors(rows)
    found, books = vector_codes.compress(_table(spark, vectors, labels).repartition(3), parts=parts, entries=entries)
    own, codes, errors = _plain_codes(vectors, parts, entries, 6, 4096)
    assert (books.entries == own).all()
    found = found.orderBy("vec_id").collect()
    assert [r.code for r in found] == [bytes(c.tolist()).hex() for c in codes]
    assert [r.error for r in found] == errors.tolist()
    assert [r.label_error for r in found] == [errors[labels == n].sum() for n in labels]


def test_metric_tree_covers_its_points_and_skips_owned_balls():
    points = np.concatenate([np.random.default_rng(k).normal(k * 5000, 60, (700, 4)) for k in range(4)]).astype(np.int64)
    tree, order = vector_codes.flatten(vector_codes.grow(points, np.arange(len(points))))
    assert sorted(order) == list(range(len(points)))
    for ball in tree:
        inside = points[order[ball["low"] : ball["high"]]]
        assert (inside.sum(axis=0) == ball["total"]).all()
        assert np.sqrt(((inside - ball["centre"]) ** 2).sum(axis=1)).max() <= ball["radius"] + 1e-6
    # Four far clusters with an entry in each are settled by stored sums, so the points may be missing.
    entries = np.array([points[k * 700] for k in range(4)])
    sums, counts = vector_codes.assign(tree, order, np.zeros((0, 4), np.int64), entries)
    assert counts.tolist() == [700] * 4 and (sums == [points[k * 700 : k * 700 + 700].sum(axis=0) for k in range(4)]).all()


def test_leading_eigenpairs_with_ties_and_tiny_gaps():
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.normal(size=(12, 12)))[0]
    for spectrum in ([9, 5, 4, 3, *[1] * 8], [5, 5, 5, 2, *[0] * 8], [3, 3 - 1e-9, 2, 1, *[0.5] * 8], [1] * 12, [2, *[0] * 11]):
        matrix = turn @ np.diag(spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        assert whitening.eigenvalues_above(matrix, 1.5) == sum(np.array(spectrum) > 1.5)
        values, vectors = whitening.leading_eigenpairs(matrix, 4)
        assert np.allclose(values, spectrum[:4], atol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)
    assert whitening.leading_eigenpairs(np.zeros((3, 3)), 4)[0].tolist() == [0, 0, 0]


def test_whitening_equals_plain_decomposition(spark):
    vectors, labels = _vectors()
    table = _table(spark, vectors, labels)
    fit = whitening.fit_whitening(table)
    found = whitening.whiten(table, fit).orderBy("vec_id").collect()
    whole = np.floor(vectors.astype(float) * 256).astype(np.int64)
    different = np.unique(whole, axis=0)
    centred = different - different.mean(axis=0)
    values, columns = np.linalg.eigh(centred.T @ centred / len(different))
    white = (whole - different.mean(axis=0)) @ columns[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert [r.vec_id for r in found] == list(range(len(vectors)))
    assert np.allclose(np.abs([r.whitened for r in found]), np.abs(white), atol=1e-9)
    assert [r.deviation for r in found] == ((len(different) * whole - different.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert fit.count == len(different) and np.allclose(fit.explained, values[::-1][:4] / values.sum()) and fit.identity_error < 1e-9


def test_whitening_without_variance_and_large_numbers(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0], 0, "") for k in range(3)], SCHEMA)
    assert [r.whitened for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [[None, None]] * 3
    large = spark.createDataFrame([(0, [1e7, 0.0], 0, ""), (1, [-1e7, 0.0], 0, ""), (2, [1e9, 1.0], 0, "")], SCHEMA)
    found = whitening.whiten(large, whitening.fit_whitening(large)).orderBy("vec_id").collect()
    whole = [[int(np.float32(x) * 256) for x in row] for row in ([1e7, 0], [-1e7, 0], [1e9, 1])]
    exact = [sum((3 * x - sum(c)) ** 2 for x, c in zip(row, zip(*whole))) for row in whole]
    assert [r.deviation for r in found] == [d if d < 2**63 else None for d in exact]


def _texts() -> list[tuple]:
    # Made-up texts: copies by case, a large group, null and empty texts, repeated rows, letters outside A to Z.
    texts = ["One text", "one TEXT", "one text ", "Ärger", "ärger", None, "", "long " * 400_000, "LONG " * 400_000, *["the same"] * 300, *[f"text {k}" for k in range(400)]]
    rows = [(k, text, "x", k) for k, text in enumerate(texts)]
    return [*rows, rows[3], rows[0], (-5, "The Same", None, 0)]


@pytest.mark.parametrize("share", [0.5, 0.1, 0.0001])
def test_copies_equal_a_plain_grouping(spark, share):
    docs = spark.createDataFrame(_texts(), "doc_id long, text string, keep_id string, group_size int").repartition(5)
    groups: dict[str, list[int]] = {}
    for key, text, *_ in _texts():
        groups.setdefault("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""), []).append(key)
    wanted = sorted((key, max(own), len(own), key == max(own), hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for key in own)
    assert sorted(tuple(r) for r in copies.find_copies(docs, share=share).collect()) == wanted
    kept = copies.remove_copies(docs, share=share)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(own) for own in groups.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(none)[0].count() == 0
    assert whitening.fit_whitening(none) is None and whitening.whiten(none, None).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert copies.find_copies(docs).count() == 0 and copies.remove_copies(docs).count() == 0


def test_jobs_on_stored_tables(spark, odd_dir):
    codes = jobs.compressed_vectors(spark, odd_dir)
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and codes.count() == 492
    assert codes.select("codebooks_sha256").distinct().count() == 1
    white = jobs.whitened_vectors(spark, odd_dir)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.count() == 4 * 492 and white.filter("identity_error < 0.0001 and explained > 0").count() == 4 * 492
    found = jobs.exact_copies(spark, odd_dir)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert found.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
