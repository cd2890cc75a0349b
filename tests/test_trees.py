"""Tree learning, contributions and the saved form against plain computations."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.jobs import models

FEATURES = ["a", "b", "c"]


def _data(rows: int = 600) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(6)
    values = draw.integers(0, 12, (rows, 3)).astype(float)
    return values, np.where(values[:, 0] > 6, 10.0, 2.0) + values[:, 1] * (values[:, 2] > 3) + draw.normal(size=rows) * 0.1


def _frame(spark, values, target):
    return spark.createDataFrame([(*map(float, v), float(y)) for v, y in zip(values, target)], "a double, b double, c double, aqi_score double")


def _best_split(values, target, min_rows):
    """The largest drop of squared error over all cuts of all features."""
    best = (0.0, None)
    for f in range(values.shape[1]):
        for cut in np.unique(values[:, f])[:-1]:
            left = values[:, f] <= cut
            if min(left.sum(), (~left).sum()) >= min_rows:
                drop = ((target - target.mean()) ** 2).sum() - sum(((target[s] - target[s].mean()) ** 2).sum() for s in (left, ~left))
                best = max(best, (drop, (f, cut)), key=lambda b: b[0])
    return best


def test_explained_candidates_add_up(spark, small_dir, tmp_path):
    found = models.explain_candidates(spark, small_dir, explained=12, background=6, out_dir=str(tmp_path), num_trees=5, rounds=5).toPandas()
    assert found.groupby("candidate").size().nunique() == 1 and found.candidate.nunique() == 3
    rows = found.groupby(["candidate", "station_id", "event_time"]).agg(total=("contribution", "sum"), prediction=("prediction", "first"), base=("base_value", "first"))
    assert len(rows) == 36 and np.allclose(rows.total, rows.prediction - rows.base)
    written = spark.read.parquet(f"{tmp_path}/importance").groupBy("candidate").agg(F.count("*").alias("n"), F.max("source").alias("source")).collect()
    assert {r.source for r in written} == {"contributions"} and all(r.n <= 20 for r in written)
