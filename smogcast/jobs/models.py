"""Jobs that prepare training data, fit and compare regressors, and read the model registry."""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.columns import HORIZON, KEY, TARGET, TIME
from smogcast.functions.scale import finite_or_null
from smogcast.jobs.common import features, hourly, tables
from smogcast.operators.predictions import regression_metrics
from smogcast.operators.profile import top_n
from smogcast.plans.explain import CONTRIBUTION_SCHEMA, explain, mean_contributions
from smogcast.plans import leadtime as lead
from smogcast.plans import registry as reg
from smogcast.plans import training as tr
from smogcast.plans.trees import TreeEnsemble, fit_gradient_boosting, fit_random_forest, read_trees
from smogcast.session import cut_lineage, run_dir
from smogcast.sources import store

log = logging.getLogger(__name__)

CANDIDATES = ["ridge", "random_forest", "gradient_boosting"]
# How the registry marks models that are stored as a table of tree nodes.
TREE_MODEL_TYPE = "tree_table"
BASELINES = ["persistence", "rolling_24h_mean", "training_mean"]


# --- registry -------------------------------------------------------------------------

def model_version(spark: SparkSession, base: str, pinned: int | None = None) -> DataFrame:
    """Serving version of each registered model name."""
    return reg.choose_version(tables(spark, base).model_registry, pinned)


def model_selection(spark: SparkSession, base: str) -> DataFrame:
    """Per model name, the version with the lowest recorded holdout RMSE."""
    return reg.best_by_rmse(tables(spark, base).model_registry)


def model_roundtrip(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Which registered models can be loaded and served.

    As a round-trip check it also fits a ridge model, appends its registry row
    to a registry copy, reloads it and verifies that it scores the feature
    table exactly as before saving.
    """
    t = tables(spark, base)
    checks = reg.load_check(t.model_registry).select("run_id", "name", "version", "loadable", "reason")
    out_dir = out_dir or run_dir(spark, "model_roundtrip")
    rows, selected = training_rows(t)
    fit = tr.fit_ridge(rows.where(F.col("part") == "train"), selected)
    model = fit.linear_model(version=0)
    saved_at = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    store.append(reg.registry_row(spark, model, "sklearn", {}, saved_at, run_id=0), f"{out_dir}/model_registry")
    reloaded = reg.serving_linear_model(spark.read.parquet(f"{out_dir}/model_registry"))
    cols = rows.columns
    diff = rows.select((model.prediction(cols) - reloaded.prediction(cols)).alias("d")).where(F.col("d") != 0)
    if diff.limit(1).count():
        raise AssertionError("reloaded model scores differently")
    return checks


def serving_model(t) -> reg.LinearModel:
    return reg.serving_linear_model(t.model_registry)


def batch_score(spark: SparkSession, base: str) -> DataFrame:
    """Every feature row scored with the serving linear model (not clamped)."""
    t = tables(spark, base)
    model = serving_model(t)
    feats = features(t)
    return feats.select(KEY, TIME, model.prediction(feats.columns).alias("prediction"))


def aligned_values(feats: DataFrame, model: reg.LinearModel, *keep: str) -> DataFrame:
    """One row per feature row and model input position with the value it feeds (gaps 0) and the columns ``keep``."""
    cells = []
    for pos, name in reg.model_positions(model):
        value = F.coalesce(finite_or_null(name), F.lit(0.0)) if name in feats.columns else F.lit(0.0)
        cells.append(F.struct(F.lit(pos).alias("position"), F.lit(name).alias("feature"), value.alias("value")))
    return feats.select(KEY, TIME, *keep, F.explode(F.array(*cells)).alias("c")).select(KEY, TIME, *keep, "c.*")


def align_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows laid out in the serving model's input order."""
    t = tables(spark, base)
    return aligned_values(features(t), serving_model(t))


# --- training data ---------------------------------------------------------------------

def select_features(spark: SparkSession, base: str) -> DataFrame:
    """Model inputs with their missing share; mostly-missing weather columns are dropped."""
    return tr.feature_shares(features(tables(spark, base)))


def training_rows(t) -> tuple[DataFrame, list[str]]:
    """Labelled feature rows, split by time (checkpointed) and imputed with column medians."""
    feats = cut_lineage(tr.temporal_split(tr.labelled(features(t))))
    selected = tr.selected_features(feats)
    return tr.impute(feats, tr.column_medians(feats, selected)), selected


def median_impute(spark: SparkSession, base: str) -> DataFrame:
    """Training matrix in long form: one row per labelled row and selected feature."""
    rows, selected = training_rows(tables(spark, base))
    return rows.unpivot([KEY, TIME], selected, "feature", "value")


def temporal_split(spark: SparkSession, base: str) -> DataFrame:
    """Each station's labelled feature rows labelled 'train' or 'test' by time."""
    feats = tr.labelled(features(tables(spark, base)))
    return tr.temporal_split(feats.select(KEY, TIME)).select(KEY, TIME, "part")


def _ridge(t):
    rows, selected = training_rows(t)
    fit = tr.fit_ridge(rows.where(F.col("part") == "train"), selected)
    return rows, selected, fit


def ridge(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Standardised ridge coefficients (alpha 1) and intercept; test metrics are written beside them."""
    rows, _, fit = _ridge(tables(spark, base))
    test = rows.where(F.col("part") == "test").withColumn("prediction", fit.prediction())
    metrics = regression_metrics(test, TARGET, "prediction", [])
    metrics.write.mode("overwrite").parquet(f"{out_dir or run_dir(spark, 'ridge')}/test_metrics")
    data = list(zip(fit.features, fit.coefficients)) + [("(intercept)", fit.intercept)]
    return spark.createDataFrame(data, "feature STRING, coefficient DOUBLE")


def baseline_metrics(rows: DataFrame) -> DataFrame:
    """Holdout metrics of persistence, the 24-row mean and the training mean."""
    train_mean = rows.where(F.col("part") == "train").agg(F.avg(TARGET)).first()[0]
    test = rows.where(F.col("part") == "test").withColumn("__tm", F.lit(train_mean).cast("double"))
    preds = test.select(TARGET, F.array(
        F.struct(F.lit("persistence").alias("baseline"), F.col("aqi_lag_1h").alias("p")),
        F.struct(F.lit("rolling_24h_mean").alias("baseline"), F.col("aqi_rolling_24h").alias("p")),
        F.struct(F.lit("training_mean").alias("baseline"), F.col("__tm").alias("p")),
    ).alias("b")).select(TARGET, F.explode("b").alias("b")).select(TARGET, "b.baseline", "b.p")
    return regression_metrics(preds, TARGET, "p", ["baseline"])


def baselines(spark: SparkSession, base: str) -> DataFrame:
    """Holdout error of the three naive predictors."""
    rows = tr.temporal_split(tr.labelled(features(tables(spark, base))))
    return baseline_metrics(cut_lineage(rows.select("part", TARGET, "aqi_lag_1h", "aqi_rolling_24h")))


def _tree_predictions(spark, base, fitter, **params) -> DataFrame:
    rows, selected = training_rows(tables(spark, base))
    model = fitter(rows.where(F.col("part") == "train"), selected, **params)
    test = rows.where(F.col("part") == "test")
    return test.select(KEY, TIME, model.prediction(test.columns).alias("prediction"))


def random_forest(spark: SparkSession, base: str, num_trees: int = 250) -> DataFrame:
    """Random-forest predictions for the holdout rows."""
    return _tree_predictions(spark, base, fit_random_forest, num_trees=num_trees)


def gradient_boosting(spark: SparkSession, base: str, rounds: int = 250) -> DataFrame:
    """Gradient-boosted-tree predictions for the holdout rows."""
    return _tree_predictions(spark, base, fit_gradient_boosting, rounds=rounds)


def fit_candidates(train_rows: DataFrame, selected: list[str], candidates: list[str] = CANDIDATES, num_trees: int = 250,
                   rounds: int = 250) -> dict[str, tr.RidgeFit | TreeEnsemble]:
    """The named candidates, each fitted to the training rows."""
    fits = {
        "ridge": lambda: tr.fit_ridge(train_rows, selected),
        "random_forest": lambda: fit_random_forest(train_rows, selected, num_trees=num_trees),
        "gradient_boosting": lambda: fit_gradient_boosting(train_rows, selected, rounds=rounds),
    }
    return {name: fits[name]() for name in candidates}


def train(spark: SparkSession, base: str, out_dir: str | None = None, trained_at: str | None = None,
          num_trees: int = 250, rounds: int = 250, candidates: list[str] = CANDIDATES) -> DataFrame:
    """Fit ridge, random forest and gradient boosting, compare them with the baselines and register the best.

    The selected model is saved with its feature list, a registry row with its
    holdout metrics and training time is appended, and its importances are
    written.  Fails with fewer than 24 training rows.
    """
    t = tables(spark, base)
    out_dir = out_dir or run_dir(spark, "train")
    rows, selected = training_rows(t)
    train_rows = rows.where(F.col("part") == "train")
    n_train = train_rows.count()
    if n_train < tr.MIN_TRAIN_ROWS:
        raise ValueError(f"only {n_train} training rows; at least {tr.MIN_TRAIN_ROWS} are needed")
    test = rows.where(F.col("part") == "test")
    fits = fit_candidates(train_rows, selected, candidates, num_trees, rounds)
    scored = [
        test.select(TARGET, F.lit(name).alias("candidate"), (fit.prediction(test.columns) if isinstance(fit, TreeEnsemble) else fit.prediction()).alias("p"))
        for name, fit in fits.items()
    ]
    cand = regression_metrics(reduce(DataFrame.unionByName, scored), TARGET, "p", ["candidate"])
    base_rows = baseline_metrics(rows).withColumnRenamed("baseline", "candidate")
    metrics = [r.asDict() for r in cand.unionByName(base_rows).collect()]
    by_name = {m["candidate"]: m for m in metrics}
    best = min(candidates, key=lambda c: (by_name[c]["rmse"], candidates.index(c)))
    trained_at = trained_at or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    run_id, version = reg.next_run(spark, f"{out_dir}/model_registry")
    chosen = fits[best]
    summary = {k: float(by_name[best][k]) for k in ("rmse", "mae", "r2")}
    if best == "ridge":
        model = chosen.linear_model(version=version)
        row = reg.registry_row(spark, model, "sklearn", summary, trained_at, run_id=run_id)
        importance = native_importance_of(train_rows, model)
    else:
        chosen.save(spark, f"{out_dir}/models/{version}")
        model = reg.LinearModel(0.0, {}, features=selected, version=version)
        row = reg.registry_row(spark, model, TREE_MODEL_TYPE, summary, trained_at, run_id=run_id).withColumn(
            "model_name", F.lit(best)).withColumn("intercept", F.lit(None).cast("double")).withColumn(
            "coefficients", F.lit(None).cast("array<struct<feature:string,weight:double>>"))
        importance = spark.createDataFrame(list(chosen.importances().items()), "feature STRING, importance DOUBLE")
    store.append(row, f"{out_dir}/model_registry")
    importance.write.parquet(f"{out_dir}/importance/version={version}")
    out = spark.createDataFrame(
        [(m["candidate"], m["rmse"], m["mae"], m["r2"], m["candidate"] == best) for m in metrics],
        "candidate STRING, rmse DOUBLE, mae DOUBLE, r2 DOUBLE, selected BOOLEAN")
    return out


def saved_run(spark: SparkSession, out_dir: str, version: int | None = None) -> Row:
    """The registry row of a model that :func:`train` saved, by default the newest."""
    saved = spark.read.parquet(f"{out_dir}/model_registry")
    if version is not None:
        saved = saved.where(F.col("version") == version)
    row = saved.orderBy(F.desc("version")).first()
    if row is None:
        raise ValueError("no such saved model")
    return row


def load_saved(spark: SparkSession, out_dir: str, run: Row) -> reg.LinearModel | TreeEnsemble:
    """Load a saved model of any kind for scoring inside tasks."""
    if run["model_type"] != TREE_MODEL_TYPE:
        return reg.serving_linear_model(spark.read.parquet(f"{out_dir}/model_registry").where(F.col("version") == run["version"]))
    return read_trees(spark, f"{out_dir}/models/{run['version']}", list(run["feature_columns"]))


def score_with_saved(spark: SparkSession, out_dir: str, rows: DataFrame, version: int | None = None) -> DataFrame:
    """Score feature rows with a model that :func:`train` saved, by default the newest, whatever its kind."""
    model = load_saved(spark, out_dir, saved_run(spark, out_dir, version))
    return rows.withColumn("prediction", model.prediction(rows.columns))


def train_by_lead_time(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Holdout error at each lead time of a ridge trained only on what is known when a forecast is made.

    The usual feature table describes an hour by its own change, so a model of
    it knows the answer.  Here an example pairs an hour with a later one, and
    the error is compared with repeating the last known score.  The model and its feature
    list are saved in a registry.
    """
    t = tables(spark, base)
    rows = cut_lineage(lead.origins_and_targets(hourly(t), t.stations))
    pairs = lead.lead_time_examples(rows)
    fit = tr.fit_ridge(pairs.where(F.col("use") == "train"), lead.LEAD_FEATURES, target="target")
    path = f"{out_dir or run_dir(spark, 'train_by_lead_time')}/model_registry"
    run_id, version = reg.next_run(spark, path)
    test = pairs.where(F.col("use") == "test").withColumn("p", F.greatest(F.lit(0.0), F.least(F.lit(500.0), fit.prediction())))
    found = cut_lineage(regression_metrics(test, "target", "p", [HORIZON]).select(HORIZON, "n", "rmse", "mae").join(
        regression_metrics(test, "target", "aqi_lag_1h", [HORIZON]).select(HORIZON, F.col("rmse").alias("persistence_rmse")), HORIZON))
    overall = found.agg(F.sqrt(F.sum(F.col("rmse") ** 2 * F.col("n")) / F.sum("n")).alias("rmse")).first()
    saved_at = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    model = fit.linear_model(name="aqi_by_lead_time", version=version)
    metrics = {} if overall["rmse"] is None else {"rmse": overall["rmse"]}
    store.append(reg.registry_row(spark, model, "sklearn", metrics, saved_at, run_id=run_id), path)
    return found


# --- explanations ---------------------------------------------------------------------

def _top_importances(importances: DataFrame, n: int) -> DataFrame:
    """The ``n`` most important features, of a table with one row per feature."""
    out = top_n(importances.withColumn("__k", F.lit(1)), ["__k"], [F.col("importance").desc(), F.col("feature").asc()], n)
    return out.select("feature", "importance", "rank")


def native_importance_of(train_rows: DataFrame, model: reg.LinearModel, n: int = 12) -> DataFrame:
    """|weight| times the population standard deviation of the fed value over training rows."""
    vals = aligned_values(train_rows, model)
    stds = vals.groupBy("feature").agg(F.stddev_pop("value").alias("sd"))
    weights = train_rows.sparkSession.createDataFrame(
        [(f, float(model.weights.get(f, 0.0))) for f in dict.fromkeys(model.features)], "feature STRING, w DOUBLE")
    imp = stds.join(F.broadcast(weights), "feature").select("feature", (F.abs("w") * F.col("sd")).alias("importance"))
    return _top_importances(imp, n)


def native_importance(spark: SparkSession, base: str) -> DataFrame:
    """Top-12 built-in importance of the serving linear model's features."""
    t = tables(spark, base)
    model = serving_model(t)
    feats = tr.temporal_split(tr.labelled(features(t)))
    return native_importance_of(feats.where(F.col("part") == "train"), model)


def newest_rows(rows: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` rows over all stations, numbered from the newest in ``__pos``."""
    order = [F.col(TIME).desc(), F.col(KEY).desc()]
    # At most ``n`` rows are left, so numbering them in one partition is cheap.
    return cut_lineage(rows.orderBy(*order).limit(n)).withColumn("__pos", F.row_number().over(Window.orderBy(*order)))


def explain_candidates(spark: SparkSession, base: str, explained: int = 100, background: int = 50, out_dir: str | None = None, **training) -> DataFrame:
    """What each feature contributed to the newest holdout predictions of every candidate, trees included.

    Writes each candidate's 20 most important features with the ``source`` of the figures: mean
    absolute contributions or, where a candidate can't be explained, its built-in importances.
    ``training`` goes to :func:`fit_candidates`.
    """
    rows, selected = training_rows(tables(spark, base))
    train_rows = rows.where(F.col("part") == "train")
    picked = newest_rows(rows.where(F.col("part") == "test"), max(explained, background))
    sample = picked.where(F.col("__pos") <= background).select(*selected).toPandas().to_numpy(dtype=float)
    out_dir = out_dir or run_dir(spark, "explain_candidates")
    found = []
    for name, fit in fit_candidates(train_rows, selected, **training).items():
        try:
            own = cut_lineage(explain(fit, picked.where(F.col("__pos") <= explained), sample))
            importances, source = mean_contributions(own), "contributions"
            found.append(own.select(F.lit(name).alias("candidate"), "*"))
        except PySparkException as error:
            log.warning("%s can't be explained, writing its built-in importances: %s", name, error)
            own = fit.importances() if isinstance(fit, TreeEnsemble) else dict(zip(fit.features, map(abs, fit.coefficients)))
            importances, source = spark.createDataFrame(list(own.items()), "feature string, importance double"), "built-in"
        _top_importances(importances, 20).withColumn("source", F.lit(source)).write.parquet(f"{out_dir}/importance/candidate={name}")
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], f"candidate string, {CONTRIBUTION_SCHEMA}")


def shap_of(test_rows: DataFrame, model: reg.LinearModel, sample: int = 120, explained: int = 100,
            background: int = 50, n: int = 20) -> DataFrame:
    """Mean absolute exact linear SHAP value per feature over the newest holdout rows.

    The newest ``sample`` rows (by time, then station) are taken with a
    distributed top-k; the last ``explained`` are explained against the mean
    of the last ``background``.
    """
    picked = newest_rows(test_rows, sample)
    vals = aligned_values(picked, model, "__pos")
    bg = vals.where(F.col("__pos") <= background).groupBy("feature").agg(F.avg("value").alias("bg"))
    weights = test_rows.sparkSession.createDataFrame(
        [(f, float(model.weights.get(f, 0.0))) for f in dict.fromkeys(model.features)], "feature STRING, w DOUBLE")
    contrib = vals.where(F.col("__pos") <= explained).join(bg, "feature").join(F.broadcast(weights), "feature")
    contrib = contrib.select("feature", F.abs(F.col("w") * (F.col("value") - F.col("bg"))).alias("c"))
    return _top_importances(contrib.groupBy("feature").agg(F.avg("c").alias("importance")), n)


def shap_importance(spark: SparkSession, base: str) -> DataFrame:
    """Top-20 mean absolute contribution of each feature to the serving linear model's holdout predictions."""
    t = tables(spark, base)
    model = serving_model(t)
    feats = tr.temporal_split(tr.labelled(features(t)))
    return shap_of(feats.where(F.col("part") == "test"), model)


def refresh_explanations(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Recompute the serving model's explanations on the current holdout without retraining."""
    t = tables(spark, base)
    model = serving_model(t)
    feats = tr.temporal_split(tr.labelled(features(t)))
    shap = shap_of(feats.where(F.col("part") == "test"), model)
    out = shap.select(F.lit(model.name).alias("name"), F.lit(model.version).alias("version"), "*")
    out.write.mode("overwrite").parquet(f"{out_dir or run_dir(spark, 'explanations')}/shap_importance")
    return out


def model_info(spark: SparkSession, base: str, as_of: str = "2026-07-01 00:00:00",
               trained_dir: str | None = None) -> DataFrame:
    """Serving version, data freshness and top importances of the default model.

    With ``trained_dir``, the folder that :func:`train` writes to, its registry
    and the importances stored for the serving version are used.  Where none are
    stored they come from the weights of the serving version or, if that is not
    a linear model, of the newest one that is; ``importance_version`` tells which.
    Freshness is the share of stations whose newest reading is fresh at ``as_of``.
    """
    from smogcast.operators.quality import freshness

    t = tables(spark, base)
    registry = spark.read.parquet(f"{trained_dir}/model_registry") if trained_dir else t.model_registry
    version = reg.choose_version(registry).where(F.col("name") == reg.DEFAULT_MODEL_NAME).first()
    if version is None:
        raise ValueError(f"no registered model named {reg.DEFAULT_MODEL_NAME!r}")
    fresh = freshness(t.stations.select(KEY), hourly(t), as_of).agg(
        F.max("latest_time").alias("newest_reading"),
        F.avg((F.col("status") == "fresh").cast("double")).alias("fresh_share")).first()
    stored = store.read_stored(spark, f"{trained_dir}/importance/version={version['version']}") if trained_dir else None
    if stored is not None:
        source, used, imp = "stored", version["version"], _top_importances(stored.select("feature", "importance"), 12)
    else:
        own = registry.where(F.col("version") == version["version"])
        model = reg.serving_linear_model(registry if reg.linear_model_rows(own).isEmpty() else own)
        feats = tr.temporal_split(tr.labelled(features(t)))
        source, used, imp = "native", model.version, native_importance_of(feats.where(F.col("part") == "train"), model)
    return imp.select(
        F.lit(reg.DEFAULT_MODEL_NAME).alias("name"),
        F.lit(version["version"]).cast("int").alias("serving_version"),
        F.lit(version["reason"]).alias("reason"),
        F.lit(fresh["newest_reading"]).cast("timestamp").alias("newest_reading"),
        F.lit(fresh["fresh_share"]).cast("double").alias("fresh_share"),
        F.lit(used).cast("int").alias("importance_version"),
        F.lit(source).alias("importance_source"), "feature", "importance", "rank")
