"""The model registry as a table: version choice, selection, load checks and linear models."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from smogcast.columns import MODEL_FEATURES
from smogcast.functions.scale import finite_or_null
from smogcast.sources.store import read_stored

APPROVED = ["approved", "production", "prod"]
SUPPORTED_MODEL_TYPES = ["sklearn", "tensorflow_keras"]
# Candidate families in tie-break order.
MODEL_ORDER = ["ridge", "random_forest", "hist_gradient_boosting", "dense_network"]
DEFAULT_MODEL_NAME = "aqi_model"


def choose_version(registry: DataFrame, pinned: int | None = None) -> DataFrame:
    """Serving version per model name: pinned, else highest approved, else highest."""
    approved = F.lower(F.col("status")).isin(APPROVED) | F.lower(F.col("stage")).isin(APPROVED)
    approved = F.coalesce(approved, F.lit(False))
    is_pin = F.lit(False) if pinned is None else (F.col("version") == F.lit(int(pinned)))
    prio = F.when(is_pin, 2).when(approved, 1).otherwise(0)
    reason = F.when(is_pin, "pinned").when(approved, "approved").otherwise("highest")
    best = registry.groupBy("name").agg(F.max(F.struct(prio.alias("p"), F.col("version").alias("v"),
                                                       reason.alias("r"))).alias("__b"))
    return best.select("name", F.col("__b.v").alias("version"), F.col("__b.r").alias("reason"))


def next_run(spark: SparkSession, path: str) -> tuple[int, int]:
    """The next free run id and version of the registry stored at ``path``, both 1 when there is none yet."""
    stored = read_stored(spark, path)
    if stored is None:
        return 1, 1
    row = stored.agg(F.max("run_id").alias("run"), F.max("version").alias("version")).first()
    return (row["run"] or 0) + 1, (row["version"] or 0) + 1


def family_rank(col: str = "model_name") -> Column:
    expr = None
    for i, name in enumerate(MODEL_ORDER):
        expr = F.when(F.col(col) == name, i) if expr is None else expr.when(F.col(col) == name, i)
    return expr.otherwise(len(MODEL_ORDER))


def best_by_rmse(registry: DataFrame) -> DataFrame:
    """Per name, the version with the lowest recorded rmse; ties by family order, then lower version."""
    rows = registry.withColumn("rmse", F.try_element_at(F.col("metrics"), F.lit("rmse")))
    rows = rows.where(F.col("rmse").isNotNull())
    key = F.struct(F.col("rmse"), family_rank(), F.col("version"))
    best = rows.groupBy("name").agg(F.min_by(F.struct("version", "model_name", "rmse"), key).alias("__b"))
    return best.select("name", "__b.version", "__b.model_name", "__b.rmse")


def load_check(registry: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing load check) and ``loadable``."""
    known = F.array(*[F.lit(f) for f in MODEL_FEATURES])
    feats = F.col("feature_columns")
    unknown = F.size(F.array_except(feats, known)) > 0
    mismatch = F.col("coefficients").isNotNull() & (F.size("coefficients") != F.size(feats))
    reason = (
        F.when(~F.coalesce(F.col("model_type").isin(SUPPORTED_MODEL_TYPES), F.lit(False)), "unsupported_model_type")
        .when(F.coalesce(F.size(feats), F.lit(0)) <= 0, "missing_feature_schema")
        .when(unknown, "unknown_feature_schema")
        .when(mismatch, "feature_count_mismatch")
    )
    return registry.withColumn("reason", reason).withColumn("loadable", F.col("reason").isNull())


@dataclass
class LinearModel:
    """A linear model on raw feature values: ``intercept + sum(weight * value)``."""

    intercept: float
    weights: dict[str, float]
    name: str = DEFAULT_MODEL_NAME
    version: int | None = None
    features: list[str] = field(default_factory=list)

    def prediction(self, columns: list[str]) -> Column:
        """Column expression of the prediction; missing, infinite or unknown inputs count 0."""
        expr = F.lit(float(self.intercept))
        for f, w in self.weights.items():
            value = F.coalesce(finite_or_null(F.col(f)), F.lit(0.0)) if f in columns else F.lit(0.0)
            expr = expr + F.lit(float(w)) * value
        return expr


def servable_linear_rows(registry: DataFrame) -> DataFrame:
    """Loadable ridge rows with an intercept and coefficients."""
    return load_check(registry).where(
        (F.col("model_name") == "ridge") & F.col("loadable")
        & F.col("intercept").isNotNull() & F.col("coefficients").isNotNull() & (F.size("coefficients") > 0))


def linear_model_rows(registry: DataFrame, name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """The servable linear rows of ``name``, newest version first."""
    return servable_linear_rows(registry).where(F.col("name") == name).orderBy(F.col("version").desc())


def linear_model_of(row: Row) -> LinearModel:
    """The model that a registry row describes."""
    weights: dict[str, float] = {}
    for c in row["coefficients"]:
        weights[c["feature"]] = weights.get(c["feature"], 0.0) + float(c["weight"] or 0.0)
    return LinearModel(float(row["intercept"]), weights, row["name"], row["version"], list(row["feature_columns"]))


def serving_linear_model(registry: DataFrame, name: str = DEFAULT_MODEL_NAME) -> LinearModel:
    """The highest-version loadable ridge model of ``name`` (one registry row reaches the driver)."""
    row = linear_model_rows(registry, name).select("name", "version", "intercept", "coefficients", "feature_columns").first()
    if row is None:
        raise ValueError(f"no loadable linear model named {name!r}")
    return linear_model_of(row)


def model_positions(model: LinearModel) -> list[tuple[int, str]]:
    return list(enumerate(model.features, start=1))


def registry_row(spark, model: LinearModel, model_type: str, metrics: dict[str, float], trained_at: str,
                 run_id: int, status: str = "candidate") -> DataFrame:
    """One registry row describing a fitted linear model."""
    from smogcast.sources.tables import schema_of

    coefs = [(f, float(model.weights.get(f, 0.0))) for f in model.features]
    data = [(run_id, model.name, model.version, status, None, "ridge", model_type, model.features,
             {k: float(v) for k, v in metrics.items()}, float(model.intercept), coefs, None)]
    df = spark.createDataFrame(data, schema_of("model_registry"))
    return df.withColumn("trained_at", F.lit(trained_at).cast("timestamp"))

