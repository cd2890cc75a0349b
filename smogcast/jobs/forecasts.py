"""Jobs over logged forecasts and stored alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.columns import HORIZON, KEY, TIME
from smogcast.functions import scale
from smogcast.functions.timeutil import display_time, local_time, utc_text
from smogcast.jobs.common import AS_OF, clamp_n, hourly, newest_per_station, tables
from smogcast.operators import predictions as pred
from smogcast.operators.episodes import unhealthy_episodes
from smogcast.operators.intervals import forecast_ranges, range_coverage
from smogcast.plans.features import with_zone
from smogcast.session import run_dir
from smogcast.sources import store


def aqi_category(spark: SparkSession, base: str) -> DataFrame:
    """Level, category and colour of every logged forecast score (unclamped)."""
    log = pred.distinct_predictions(tables(spark, base).forecast_log)
    s = "predicted_aqi_score"
    return log.select("prediction_id", scale.score_level(s).alias("level"), scale.score_category(s).alias("category"),
                      scale.score_colour(s).alias("colour"))


def alert_level(spark: SparkSession, base: str) -> DataFrame:
    """Alert class of every logged forecast score."""
    log = pred.distinct_predictions(tables(spark, base).forecast_log)
    return log.select("prediction_id", scale.alert_level("predicted_aqi_score").alias("alert_level"))


def _annotated(spark, base) -> DataFrame:
    log = pred.distinct_predictions(tables(spark, base).forecast_log)
    return pred.annotate(log).select(*pred.PREDICTION_COLUMNS)


def annotate_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Logged scores clamped to 0..500 with level, category and alert."""
    return _annotated(spark, base)


def alert_rows(spark: SparkSession, base: str) -> DataFrame:
    """Logged forecast rows that raise an alert."""
    out = _annotated(spark, base).where(pred.is_alert())
    return out.select("prediction_id", KEY, TIME, "forecast_horizon", "created_at", "predicted_aqi_score",
                      "alert_level")


def alert_severity(spark: SparkSession, base: str) -> DataFrame:
    """Severity rank and message of every stored alert's normalised class."""
    alerts = tables(spark, base).alert_log
    cls = scale.normalise_alert("alert_level")
    return alerts.select("alert_id", cls.alias("alert_class"),
                         scale.alert_severity(cls).alias("severity"), scale.alert_message(cls).alias("message"))


def current_predictions(spark: SparkSession, base: str) -> DataFrame:
    return pred.newest_per_hour(tables(spark, base).forecast_log)


def newest_forecast_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """The predictions table: each station-hour's prediction from the newest run."""
    return current_predictions(spark, base)


def daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Min, mean and max forecast per station and local date, with the category of the max."""
    t = tables(spark, base)
    cur = pred.newest_per_hour(t.forecast_log).where(F.col("predicted_aqi_score").isNotNull())
    cur = with_zone(cur, t.stations)
    cur = cur.withColumn("local_date", F.to_date(local_time(TIME, "tz")))
    out = cur.groupBy(KEY, "local_date").agg(
        F.min("predicted_aqi_score").alias("min_aqi"), F.avg("predicted_aqi_score").alias("mean_aqi"),
        F.max("predicted_aqi_score").alias("max_aqi"),
    )
    return out.withColumn("max_category", scale.score_category("max_aqi"))


def alert_summary(spark: SparkSession, base: str) -> DataFrame:
    """Alert hours and the most severe alert in each station's current predictions."""
    return pred.alert_summary(current_predictions(spark, base))


def forecast_headline(spark: SparkSession, base: str) -> DataFrame:
    """Current, next-hour and worst forecast per station; category falls back to the forecast."""
    t = tables(spark, base)
    run = pred.annotate(pred.newest_run(pred.distinct_predictions(t.forecast_log)))
    heads = run.groupBy(KEY).agg(
        F.min_by(F.struct("predicted_aqi_score", "aqi_category"),
                 F.struct("forecast_horizon", "prediction_id")).alias("__next"),
        F.max("predicted_aqi_score").alias("worst_score"),
    )
    latest = newest_per_station(hourly(t).select(KEY, TIME, "aqi_score", "aqi_category", "primary_pollutant"))
    df = heads.join(latest, on=KEY, how="left")
    category = F.coalesce(F.col("aqi_category"), F.col("__next.aqi_category"))
    return df.select(
        KEY, F.col("aqi_score").alias("current_score"), F.col("__next.predicted_aqi_score").alias("next_score"),
        "worst_score", category.alias("category"), F.col("primary_pollutant").alias("primary"),
        scale.level_colour(scale.category_level(category)).alias("colour"),
    )


def recent_alerts(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """The newest stored alerts of each station (N clamped to 1..500, default 20)."""
    return pred.recent_alerts(tables(spark, base).alert_log, clamp_n(n, 20, 1, 500))


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per-station accuracy of the newest predictions against observed hourly scores."""
    t = tables(spark, base)
    cur = pred.newest_per_hour(t.forecast_log).select(KEY, TIME, "predicted_aqi_score")
    obs = hourly(t).select(KEY, TIME, "aqi_score")
    pairs = cur.join(obs, on=[KEY, TIME]).where(
        F.col("aqi_score").isNotNull() & F.col("predicted_aqi_score").isNotNull())
    return pred.regression_metrics(pairs, "aqi_score", "predicted_aqi_score", [KEY])


def observed_forecasts(made: DataFrame, observed: DataFrame) -> DataFrame:
    """Annotated predictions joined to the observed score of their hour, where both have one."""
    pairs = made.withColumn(TIME, F.date_trunc("hour", TIME)).join(observed.select(KEY, TIME, "aqi_score"), on=[KEY, TIME])
    return pairs.where(F.col("aqi_score").isNotNull() & F.col("predicted_aqi_score").isNotNull())


def forecast_accuracy_by_horizon(spark: SparkSession, base: str) -> DataFrame:
    """Error of every logged forecast by lead time, also of those that a newer run replaced.

    A lead time without any observed hour has 0 pairs and no errors.
    """
    t = tables(spark, base)
    pairs = observed_forecasts(pred.annotate(pred.distinct_predictions(t.forecast_log)), hourly(t))
    found = pred.regression_metrics(pairs, "aqi_score", "predicted_aqi_score", [HORIZON])
    every = t.forecast_log.select(HORIZON).distinct()
    return every.join(found, HORIZON, "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def forecast_intervals(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every logged forecast with the range that its observed score should fall in, from earlier errors.

    The ranges are stored in ``<out>/intervals``.  ``<out>/coverage`` reports, by lead time, how
    often the observed score lay within them.
    """
    t = tables(spark, base)
    out_dir = out_dir or run_dir(spark, "forecast_intervals")
    observed = hourly(t).select(KEY, TIME, "aqi_score")
    made = _annotated(spark, base)
    ranges = forecast_ranges(made, observed_forecasts(made, observed))
    columns = ["prediction_id", KEY, TIME, HORIZON, "predicted_aqi_score", "n_errors", "lower", "upper"]
    stored = store.overwrite_snapshot(ranges.select(*columns), f"{out_dir}/intervals")
    range_coverage(stored, observed).write.mode("overwrite").parquet(f"{out_dir}/coverage")
    return stored


def pollution_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Every spell of unhealthy air with its length and peak, and how long before it a forecast first warned."""
    t = tables(spark, base)
    return unhealthy_episodes(hourly(t), t.forecast_log)


def prediction_log(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Append each station's newest forecast run to a prediction log and copy its alerts.

    The batch is written whole to ``<out>/prediction_log`` and its alerting
    rows to ``<out>/alerts``; the alert copies are returned.
    """
    t = tables(spark, base)
    out_dir = out_dir or run_dir(spark, "prediction_log")
    batch = pred.annotate(pred.newest_run(pred.distinct_predictions(t.forecast_log)))
    batch = batch.withColumn("created_at", F.lit(as_of).cast("timestamp"))
    return store.log_predictions(spark, batch.select(*pred.PREDICTION_COLUMNS), out_dir)


def json_records(spark: SparkSession, base: str) -> DataFrame:
    """Annotated forecast rows as JSON objects with UTC times and the station's local display time.

    Timestamps are written as ``yyyy-MM-ddTHH:mm:ssZ``; missing values are
    written as null rather than left out.
    """
    t = tables(spark, base)
    rows = with_zone(_annotated(spark, base), t.stations)
    fields = []
    for c in pred.PREDICTION_COLUMNS:
        fields.append(utc_text(c).alias(c) if c in (TIME, "created_at") else F.col(c))
    fields += [display_time(TIME, "tz").alias("event_time_local"), F.col("tz").alias("event_timezone")]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select("prediction_id", record.alias("record"))
