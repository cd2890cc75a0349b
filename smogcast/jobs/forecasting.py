"""Forecast jobs: horizon rows, recursive forecasts, the stored forecast and the alert feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.columns import HORIZON, KEY, TIME
from smogcast.jobs.common import AS_OF, clamp_n, hourly, tables
from smogcast.jobs.models import load_saved, saved_run, train
from smogcast.operators import predictions as pred
from smogcast.operators.profile import top_n
from smogcast.plans import backtest
from smogcast.plans import forecast as fc
from smogcast.plans.registry import linear_model_of, linear_model_rows, servable_linear_rows, serving_linear_model
from smogcast.plans.trees import TreeEnsemble
from smogcast.session import cut_lineage, run_dir
from smogcast.sources import store

BACKTEST_SCHEMA = "run_id long, name string, version int, forecast_horizon int, n long, rmse double, mae double, persistence_rmse double"
FORECAST_COLUMNS = [KEY, TIME, HORIZON, "predicted_aqi_score", "predicted_aqi_level", "aqi_category", "alert_level"]


def forecast_horizon(spark: SparkSession, base: str, horizon: int | None = None) -> DataFrame:
    """The future hours each station's forecast covers, numbered from 1."""
    t = tables(spark, base)
    return fc.horizon_rows(t.provider_payloads, t.stations, horizon).select(KEY, TIME, HORIZON)


def forecast_scores(t, horizon: int | None = None, without: DataFrame | None = None) -> DataFrame:
    """Scores of the serving model for all stations but those in ``without``."""
    model = serving_linear_model(t.model_registry)
    payloads = t.provider_payloads
    if without is not None:
        payloads = payloads.join(without, KEY, "left_anti")
    future = fc.future_inputs(payloads, t.stations, horizon)
    return fc.recursive_forecast(future, fc.seeds(hourly(t)), model)


def recursive_forecast(spark: SparkSession, base: str, horizon: int | None = None) -> DataFrame:
    """Each station's recursive forecast up to 72 hours ahead from the serving linear model."""
    return forecast_scores(tables(spark, base), horizon)


def forecast_with_saved(spark: SparkSession, base: str, trained_dir: str, horizon: int | None = None) -> DataFrame:
    """Each station's recursive forecast with the newest model saved in ``trained_dir``, linear or trees."""
    t = tables(spark, base)
    run = saved_run(spark, trained_dir)
    model = load_saved(spark, trained_dir, run)
    fold = fc.recursive_tree_forecast if isinstance(model, TreeEnsemble) else fc.recursive_forecast
    scores = fold(fc.future_inputs(t.provider_payloads, t.stations, horizon), fc.seeds(hourly(t)), model)
    return pred.annotate(scores).select(F.lit(run["model_name"]).alias("candidate"), *FORECAST_COLUMNS)


def retrain_and_forecast(spark: SparkSession, base: str, horizon: int | None = None, out_dir: str | None = None, **training) -> DataFrame:
    """Train the candidates, save and reload the best of them, and forecast every station with it.

    ``training`` goes to :func:`smogcast.jobs.models.train`.
    """
    out_dir = out_dir or run_dir(spark, "retrain")
    train(spark, base, out_dir=out_dir, **training)
    return forecast_with_saved(spark, base, out_dir, horizon)


def model_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Error by lead time of every servable linear model, replayed from each past forecast response.

    Each replay sees only readings and weather that had arrived by then; its
    steps are compared with the full hourly series and with repeating the last
    score known.  A step that no reading covers has 0 pairs.
    """
    t = tables(spark, base)
    # One registry row for each model.
    runs = servable_linear_rows(t.model_registry).orderBy("run_id").collect()
    if not runs:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    future, seed = backtest.replay_inputs(t.provider_payloads, t.stations, t.air_history)
    seed = cut_lineage(seed)
    last = F.coalesce(F.element_at("seed", -1), F.lit(fc.DEFAULT_SEED))
    observed = hourly(t).select(F.col(KEY).alias("station"), F.col(TIME).alias("hour"), "aqi_score")
    steps = future.select(KEY, "station", HORIZON, F.date_trunc("hour", TIME).alias("hour"))
    truth = steps.join(observed, ["station", "hour"], "left").join(seed, KEY, "left").select(KEY, HORIZON, "aqi_score", last.alias("last"))
    models = F.array(*[
        F.struct(F.lit(run["run_id"]).cast("long").alias("run_id"), F.lit(run["name"]).cast("string").alias("name"), F.lit(run["version"]).cast("int").alias("version"))
        for run in runs
    ])
    found = fc.recursive_forecasts(future, seed, [linear_model_of(run) for run in runs]).join(truth, [KEY, HORIZON])
    found = found.select(HORIZON, "aqi_score", "last", F.explode(F.arrays_zip(models.alias("model"), F.col("predicted_aqi_scores").alias("score"))).alias("by"))
    error, still = F.col("aqi_score") - F.col("by.score"), F.col("aqi_score") - F.col("last")
    return found.groupBy("by.model.run_id", "by.model.name", "by.model.version", HORIZON).agg(
        F.count("aqi_score").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(still * still)).alias("persistence_rmse"))


def predict(spark: SparkSession, base: str, horizon: int | None = None, store_results: bool = True,
            as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Annotated recursive forecast per station, optionally stored.

    Storing upserts the forecast into the predictions table, where a row of the
    newest ``as_of`` wins whatever the order of the runs, appends it to the
    prediction log and copies alerting rows to the alert table.  Only this run's
    rows are returned.
    """
    t = tables(spark, base)
    out = pred.annotate(forecast_scores(t, horizon)).select(*FORECAST_COLUMNS)
    if not store_results:
        return out
    out_dir = out_dir or run_dir(spark, "predict")
    stamped = cut_lineage(out.withColumn("created_at", F.lit(as_of).cast("timestamp")))
    run = stamped.withColumn("run_id", F.lit(uuid.uuid4().hex))
    store.upsert(spark, f"{out_dir}/predictions", run, [KEY, TIME], order=[F.col("created_at"), F.col("run_id")])
    store.log_predictions(spark, stamped, out_dir)
    return stamped.select(*FORECAST_COLUMNS)


def alert_feed(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Each station's alerts from the first source that has any.

    Sources in order: stored alerts; alerting rows among the 200 newest
    current predictions; the alerting steps of a fresh forecast, which is made
    only for stations without the others, and for none if no model can serve.
    """
    t = tables(spark, base)
    n = clamp_n(n, 20, 1, 500)
    cols = [KEY, "source", "rank", TIME, "predicted_aqi_score", "alert_level"]
    stored = pred.recent_alerts(t.alert_log, n).withColumn("source", F.lit("stored_alerts"))
    recent = pred.alerts_among_recent(pred.newest_per_hour(t.forecast_log), n)
    recent = recent.withColumn("source", F.lit("recent_predictions"))
    sources = [stored.select(*cols), recent.select(*cols)]
    if linear_model_rows(t.model_registry).isEmpty():
        return pred.first_available(sources)
    served = stored.select(KEY).union(recent.select(KEY)).distinct()
    fresh = pred.annotate(forecast_scores(t, without=served)).where(pred.is_alert())
    fresh = top_n(fresh, [KEY], [F.col(HORIZON).asc()], n).withColumn("source", F.lit("current_forecast"))
    return pred.first_available([*sources, fresh.select(*cols)])
