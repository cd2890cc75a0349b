"""Vector operators against all pairs, and transcripts against their known speakers."""

from __future__ import annotations

import numpy as np

from smogcast.llm import near_vectors, nearest, transcripts

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _vectors() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(600, 16)).astype(np.float32)
    vectors[100:160] = vectors[0] + draw.normal(size=(60, 16)).astype(np.float32) * 0.05
    vectors[200:220] = vectors[1]
    return vectors, draw.integers(0, 3, 600)


def _odd() -> list[tuple]:
    return [(600, None, 1, ""), (601, [0.0] * 16, 1, ""), (602, [float("nan")] * 16, 1, ""), (603, [None, *[1.0] * 15], 1, ""), (604, [1.0, 2.0], 1, ""), (605, [], 1, ""), (606, [1.0] * 16, None, "")]


def test_near_vectors_equal_all_pairs(spark):
    vectors, labels = _vectors()
    rows = [(k, v.tolist(), int(n), "clash") for k, (v, n) in enumerate(zip(vectors, labels))] + _odd()
    found = near_vectors.group_near_vectors(spark.createDataFrame(rows, SCHEMA), least=0.98).orderBy("vec_id").collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(600, dtype=bool)
    root = np.arange(600)
    for _ in range(60):
        root = np.minimum(root, np.where(linked, root[None, :], 600).min(axis=1))
    assert [r.n_links for r in found] == [*linked.sum(axis=1), *[0] * 7]
    assert [r.component_id for r in found] == [*root, *range(600, 607)]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_nearest_vectors_recall_and_order(spark):
    vectors, labels = _vectors()
    table = spark.createDataFrame([(k, v.tolist(), int(n), "clash") for k, (v, n) in enumerate(zip(vectors, labels))] + _odd(), SCHEMA)
    found = nearest.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=20).toPandas()
    scores = vectors[::20].astype(float) @ vectors.astype(float).T
    scores[np.arange(30), np.arange(0, 600, 20)] = -np.inf
    hits = 0
    for query, own in found[found.query_id < 600].groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert own.sort_values(["score", "vec_id"], ascending=[False, True])["rank"].tolist() == list(range(1, 21))
        hits += (own.score >= np.sort(scores[query // 20])[-20] - 1e-9).sum()
    assert hits >= 0.9 * 600


def test_search_shuffles_no_vector_for_each_group_of_queries(spark):
    vectors, _ = _vectors()
    table = spark.createDataFrame([(k, v.tolist(), 0, "") for k, v in enumerate(vectors)], SCHEMA)
    plan = nearest.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=20)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "SortMergeJoin" not in plan and "FlatMapGroupsInArrow" not in plan


def test_empty_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors.group_near_vectors(none).count() == 0 and nearest.nearest_neighbours(none, none).count() == 0


def test_transcripts(spark):
    # Chats made up for this test.
    known = [[("user", "User: how are you?"), ("assistant", "Assistant: fine.\nAnd you?"), ("user", "User: well")], [("system", "System: be brief"), ("user", "User: what is two and two?"), ("assistant", "Assistant: four")]] * 10
    model = transcripts.learn(spark.createDataFrame([(turns,) for turns in known], "turns array<struct<role:string,text:string>>"))
    texts = [("User: hello?\nAssistant: hi.\nmore", "x"), (None, "x"), (" \n", "x"), ("Human: hello?\nAI: hi.", "x")]
    found = transcripts.format_transcripts(spark.createDataFrame(texts, "text string, turns string"), model).collect()
    assert [[tuple(t) for t in r.turns] for r in found] == [[("user", "hello?"), ("assistant", "hi.\nmore")], [], [], [("user", "hello?"), ("assistant", "hi.")]]
    assert found[3].rendered == "<|user|>\nhello?\n<|end|>\n<|assistant|>\nhi.\n<|end|>" and found[1].rendered == ""
