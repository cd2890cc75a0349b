"""What each feature adds to a prediction: Shapley values against a background sample."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.columns import KEY, TIME
from smogcast.plans.training import RidgeFit
from smogcast.plans.trees import TreeEnsemble

CONTRIBUTION_SCHEMA = f"{KEY} long, {TIME} timestamp, feature string, contribution double, prediction double, base_value double"


def tree_contributions(model: TreeEnsemble, row: np.ndarray, background: np.ndarray, seed: int = 42) -> np.ndarray:
    """Estimated Shapley values of one row.

    From each background row a walk switches one feature after another to the
    row's value, in random order, and a second walk in the reverse order.  Each
    switch credits its feature with the change of the prediction, so the values
    sum exactly to the prediction minus the background's mean, and a feature
    that never changes gets nothing.
    """
    orders = np.random.default_rng(seed).permuted(np.tile(np.arange(len(row)), (len(background), 1)), axis=1)
    orders, start = np.concatenate([orders, orders[:, ::-1]]), np.concatenate([background, background])
    rank = orders.argsort(axis=1)
    switched = rank[:, None] < np.arange(len(row) + 1)[None, :, None]
    walks = np.where(switched, row, start[:, None])
    change = np.diff(model.predict(walks.reshape(-1, len(row))).reshape(len(start), -1), axis=1)
    return np.take_along_axis(change, rank, axis=1).mean(axis=0)


def explain(model: RidgeFit | TreeEnsemble, rows: DataFrame, background: np.ndarray) -> DataFrame:
    """Contribution of every feature to the model's prediction for each of ``rows``.

    ``background`` is a small sample whose columns are the model's features; the
    rows are explained by tasks side by side.  A linear model's values are exact.
    """
    features = model.features
    if isinstance(model, RidgeFit):
        weights, centre = np.array(model.coefficients) / model.scales, background.mean(axis=0)
        score = lambda x: (x - model.means) @ weights + model.intercept
        of = lambda x: weights * (x - centre)
    else:
        score, of = model.predict, lambda x: tree_contributions(model, x, background)
    base = float(score(background).mean())

    def explained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[features].to_numpy(dtype=float)
            for keys, row, prediction in zip(batch[[KEY, TIME]].itertuples(index=False), values, score(values)):
                yield pd.DataFrame({KEY: keys[0], TIME: keys[1], "feature": features, "contribution": of(row), "prediction": prediction, "base_value": base})

    spread = rows.select(KEY, TIME, *features).repartition(rows.sparkSession.sparkContext.defaultParallelism, KEY, TIME)
    return spread.mapInPandas(explained, CONTRIBUTION_SCHEMA)


def mean_contributions(contributions: DataFrame) -> DataFrame:
    """Mean absolute contribution of each feature."""
    return contributions.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("importance"))
