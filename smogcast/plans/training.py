"""Training data preparation and the candidate regressors.

Every statistic is one distributed aggregate whose result is model-sized
(a few numbers per feature); only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.columns import KEY, MODEL_FEATURES, TARGET, TIME, WEATHER
from smogcast.functions.scale import finite_or_null
from smogcast.plans.registry import LinearModel

MAX_WEATHER_MISSING = 0.5
TEST_FRACTION = 0.2
MIN_TRAIN_ROWS = 24


def feature_shares(features: DataFrame) -> DataFrame:
    """Missing share of each of the 25 model features, pooled over rows, and whether it is kept.

    An absent column is fully missing; only weather columns missing in more
    than half the rows are dropped.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in MODEL_FEATURES:
        if f in features.columns:
            aggs.append(F.count_if(F.col(f).isNull()).alias(f))
        else:
            aggs.append(F.count(F.lit(1)).alias(f))
    wide = features.agg(*aggs)
    long = wide.select("__n", F.posexplode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("nulls")) for f in MODEL_FEATURES
    ])).alias("pos", "s"))
    share = F.when(F.col("__n") > 0, F.col("s.nulls") / F.col("__n")).otherwise(F.lit(1.0))
    out = long.select((F.col("pos") + 1).cast("int").alias("position"), F.col("s.feature").alias("feature"),
                      share.alias("missing_share"))
    selected = ~(F.col("feature").isin(WEATHER) & (F.col("missing_share") > MAX_WEATHER_MISSING))
    return out.withColumn("selected", selected)


def selected_features(features: DataFrame) -> list[str]:
    rows = feature_shares(features).where("selected").orderBy("position").select("feature").collect()
    return [r[0] for r in rows]


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col(TARGET).isNotNull())


def column_medians(rows: DataFrame, columns: list[str], error: float = 0.001) -> dict[str, float]:
    """Exact median of each column over finite values; 0 for a column without any.

    Approximate quantiles give a bracket around each median.  One pass then counts the values
    below it and, by value, those inside, so no task ever holds a column's values.
    """
    finite = rows.select(*[finite_or_null(c).alias(c) for c in columns])
    low, high = 0.5 - 2 * error, 0.5 + 2 * error
    brackets = {c: q for c, q in zip(columns, finite.approxQuantile(columns, [low, high], error)) if q}
    if not brackets:
        return dict.fromkeys(columns, 0.0)
    # Of a value outside its bracket only the side matters; it stands for all values there.
    sides = [F.when(F.col(c) < least, F.lit(float("-inf"))).when(F.col(c) > most, F.lit(float("inf"))).otherwise(F.col(c)).alias(c)
             for c, (least, most) in brackets.items()]
    counts = finite.select(*sides).unpivot([], list(brackets), "feature", "value").where(F.col("value").isNotNull()).groupBy("feature", "value").count()
    order = Window.partitionBy("feature").orderBy("value")
    counts = counts.withColumns({"upto": F.sum("count").over(order), "n": F.sum("count").over(Window.partitionBy("feature"))})
    # The middle value, or the two middle ones of an even count.
    below, half = F.col("upto") - F.col("count"), F.floor((F.col("n") + 1) / 2)
    first = F.max(F.when((below < half) & (half <= F.col("upto")), F.col("value")))
    second = F.max(F.when((below < F.floor(F.col("n") / 2) + 1) & (F.floor(F.col("n") / 2) + 1 <= F.col("upto")), F.col("value")))
    found = {r["feature"]: (r["a"] + r["b"]) / 2 for r in counts.groupBy("feature").agg(first.alias("a"), second.alias("b")).collect()}
    return {c: float(found.get(c, 0.0)) for c in columns}


def impute(rows: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Replace missing or infinite feature values by the column median."""
    return rows.withColumns({c: F.coalesce(finite_or_null(c), F.lit(m)) for c, m in medians.items()})


def temporal_split(rows: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Label each station's rows 'train' or 'test' by time.

    The first ``min(max(1, floor(n * (1 - f))), n - 1)`` rows train.
    """
    w = Window.partitionBy(KEY).orderBy(TIME)
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    cut = F.least(F.greatest(F.lit(1), F.floor(n * F.lit(1.0 - test_fraction))), n - 1)
    out = rows.withColumn("__rn", F.row_number().over(w)).withColumn("__cut", cut)
    return out.withColumn("part", F.when(F.col("__rn") <= F.col("__cut"), "train").otherwise("test")).drop(
        "__rn", "__cut")


@dataclass
class RidgeFit:
    """A ridge fit on standardised features: ``y = intercept + sum(coef * (x - mean) / scale)``."""

    features: list[str]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float

    def linear_model(self, name: str = "aqi_model", version: int | None = None) -> LinearModel:
        weights = {f: c / s for f, c, s in zip(self.features, self.coefficients, self.scales)}
        intercept = self.intercept - sum(weights[f] * m for f, m in zip(self.features, self.means))
        return LinearModel(intercept, weights, name, version, list(self.features))

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for f, m, s, c in zip(self.features, self.means, self.scales, self.coefficients):
            expr = expr + F.lit(c) * ((F.col(f) - F.lit(m)) / F.lit(s))
        return expr


def moments(rows: DataFrame, columns: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, mean of each column and population covariance of each pair of columns.

    A pair counts where both values are known.  Each task multiplies its rows as matrices and
    passes on one table of sums, which Spark adds up.
    """
    width = len(columns)
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in columns])
    # Sums of deviations are exact for any centre; one near the mean keeps digits, and a constant column's own value keeps it constant.
    some = rows.limit(1000).toPandas().astype(float)
    centre = some.mean().clip(some.min(), some.max()).fillna(0.0).to_numpy()

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * width + 1, 2 * width + 1))
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            known = ~np.isnan(values)
            parts = np.column_stack([np.where(known, values - centre, 0.0), known, np.ones(len(values))])
            total += parts.T @ parts
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])

    total = np.zeros((2 * width + 1) ** 2)
    for at, value in rows.mapInArrow(products, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
        total[at] = value
    total = total.reshape(2 * width + 1, -1)
    pairs = np.maximum(total[width:-1, width:-1], 1.0)
    sums = total[:width, width:-1] / pairs
    return int(total[-1, -1]), centre + np.diag(sums), total[:width, :width] / pairs - sums * sums.T


def fit_ridge(train: DataFrame, features: list[str], alpha: float = 1.0, target: str = TARGET) -> RidgeFit:
    """Closed-form ridge on standardised features with an unpenalised intercept.

    One pass computes the population covariances of all feature pairs and
    with the target; the small linear system is then solved on the driver.  A
    constant feature keeps scale 1 and gets coefficient 0.
    """
    p = len(features)
    n, means, every = moments(train, [*features, target])
    if n == 0:
        raise ValueError("no training rows")
    cov = every[:p, :p]
    var = np.diag(cov).copy()
    scales = np.where(var > 0, np.sqrt(np.maximum(var, 0.0)), 1.0)
    gram = n * cov / np.outer(scales, scales)
    rhs = n * every[:p, p] / scales
    coef = np.linalg.solve(gram + alpha * np.eye(p), rhs) if p else np.zeros(0)
    return RidgeFit(list(features), [float(m) for m in means[:p]], [float(s) for s in scales],
                    [float(c) for c in coef], float(means[p]))
