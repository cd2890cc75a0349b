"""Operators that spread one long series or column over many tasks return the same rows as plain ones."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from smogcast.operators.asof import asof_nearest
from smogcast.plans.training import column_medians, moments


@pytest.mark.parametrize("values", [[3.0], [4.0, 1.0], [None, 5.0, float("inf"), 7.0, 7.0], [None, float("nan")], list(np.random.default_rng(1).normal(size=5001).round(2)), list(np.random.default_rng(2).exponential(size=20_000))])
def test_medians_equal_pandas(spark, values):
    table = spark.createDataFrame([(None if v is None else float(v), 2.0) for v in values], "a double, b double").repartition(7)
    plain = pd.Series(values, dtype=float).replace([np.inf, -np.inf], np.nan).median()
    assert column_medians(table, ["a", "b"]) == {"a": 0.0 if np.isnan(plain) else plain, "b": 2.0}


def test_nearest_rows_across_span_edges(spark):
    draw, start = np.random.default_rng(5), datetime(2026, 1, 1)
    left = [(1, start + timedelta(minutes=int(m))) for m in np.unique(draw.integers(0, 20_000, 700))]
    right = [(1, start + timedelta(minutes=int(m)), float(m)) for m in np.unique(draw.integers(0, 20_000, 200))]
    sides = spark.createDataFrame(left, "k long, t timestamp"), spark.createDataFrame(right, "k long, t timestamp, v double")
    plain = []
    for _, t in left:
        near = min(right, key=lambda r: (abs(r[1] - t), r[1]))
        plain.append((t, near[2] if abs(near[1] - t) <= timedelta(minutes=90) else None))
    for span in (1, 6 * 3600, 10**9):
        found = asof_nearest(*sides, "k", "t", ["v"], 5400, span_seconds=span)
        assert sorted((r.t, r.v) for r in found.collect()) == plain
    spread = asof_nearest(*sides, "k", "t", ["v"], 5400, span_seconds=1)
    assert "__span" not in spread.columns and "hashpartitioning(k" in spread._jdf.queryExecution().toString()


def test_moments_equal_spark_covariances(spark):
    values = pd.DataFrame(np.random.default_rng(3).normal(1e6, 2.0, size=(3000, 3)), columns=["a", "b", "c"]).assign(same=0.1)
    values.loc[::7, "b"] = None
    table = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in values.to_numpy()], "a double, b double, c double, same double")
    n, means, cov = moments(table.repartition(5), list(values.columns))
    assert n == 3000 and means == pytest.approx(values.mean().to_numpy()) and cov[3].tolist() == [0.0] * 4
    plain = table.agg(*[F.covar_pop(a, b) for a in values for b in values]).first()
    assert cov.ravel() == pytest.approx(np.array(plain), rel=1e-7, abs=1e-9)
