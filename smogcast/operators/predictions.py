"""Operators over logged forecasts and alerts: annotation, newest run, summaries and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.columns import KEY, TIME
from smogcast.functions import scale
from smogcast.operators.hourly import latest_per_key
from smogcast.operators.profile import top_n

PREDICTION_COLUMNS = [
    "prediction_id", KEY, TIME, "forecast_horizon", "created_at", "predicted_aqi_score",
    "predicted_aqi_level", "aqi_category", "alert_level",
]


def distinct_predictions(log: DataFrame) -> DataFrame:
    """One row per prediction id (rows written twice are identical copies)."""
    return log.dropDuplicates(["prediction_id"])


def annotate(df: DataFrame, score: str = "predicted_aqi_score") -> DataFrame:
    """Clamp a prediction to 0..500 (NULL stays NULL) and add level, category and alert."""
    out = df.withColumn(score, scale.clamp_score(score))
    return out.withColumns({
        "predicted_aqi_level": scale.score_level(score),
        "aqi_category": scale.score_category(score),
        "alert_level": scale.alert_level(score),
    })


def is_alert(col: str = "alert_level"):
    return F.col(col).isNotNull() & (F.col(col) != "normal")


def newest_per_hour(log: DataFrame) -> DataFrame:
    """Per station and forecast hour, the prediction of the newest run, annotated."""
    order = [F.col("created_at"), F.col("forecast_run_id"), F.col("prediction_id")]
    values = ["prediction_id", "forecast_horizon", "created_at", "predicted_aqi_score"]
    kept = latest_per_key(log, [KEY, TIME], order, values)
    return annotate(kept).select(KEY, TIME, *[c for c in PREDICTION_COLUMNS if c not in (KEY, TIME)])


def newest_run(log: DataFrame) -> DataFrame:
    """Rows of each station's newest run (greatest created_at, then forecast_run_id)."""
    runs = log.groupBy(KEY).agg(F.max(F.struct("created_at", "forecast_run_id")).alias("__r"))
    runs = runs.select(KEY, F.col("__r.created_at").alias("created_at"),
                       F.col("__r.forecast_run_id").alias("forecast_run_id"))
    return log.join(runs, on=[KEY, "created_at", "forecast_run_id"], how="left_semi")


def alert_summary(current: DataFrame) -> DataFrame:
    """Alert hours and the most severe alert per station."""
    sev = scale.alert_severity(F.col("alert_level"))
    agg = current.groupBy(KEY).agg(
        F.count_if(is_alert()).alias("alert_hours"),
        F.max_by(F.when(is_alert(), F.col("alert_level")), F.when(is_alert(), sev)).alias("__worst"),
    )
    worst = F.coalesce(F.col("__worst"), F.lit("normal"))
    return agg.select(KEY, "alert_hours", worst.alias("worst_alert"),
                      scale.alert_severity(worst).alias("worst_severity"))


def recent_alerts(alerts: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` stored alerts per station, rank 1 newest; levels normalised."""
    out = top_n(alerts, [KEY], [F.col(TIME).desc(), F.col("alert_id").desc()], n)
    return out.select(KEY, "rank", "alert_id", TIME, "predicted_aqi_score",
                      scale.normalise_alert("alert_level").alias("alert_level"))


def alerts_among_recent(current: DataFrame, n: int, window_rows: int = 200) -> DataFrame:
    """The ``n`` newest alerting rows among each station's ``window_rows`` newest predictions."""
    w = Window.partitionBy(KEY).orderBy(F.col(TIME).desc())
    recent = current.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= window_rows)
    alerting = recent.where(is_alert())
    return top_n(alerting, [KEY], [F.col(TIME).desc()], n)


def first_available(sources: list[DataFrame]) -> DataFrame:
    """Per station, the rows of the first source (by list order) that has any for it."""
    tagged = None
    for i, df in enumerate(sources):
        df = df.withColumn("__prio", F.lit(i))
        tagged = df if tagged is None else tagged.unionByName(df)
    best = F.min("__prio").over(Window.partitionBy(KEY))
    return tagged.withColumn("__best", best).where(F.col("__prio") == F.col("__best")).drop("__prio", "__best")


def regression_metrics(pairs: DataFrame, y: str, p: str, group: list[str]) -> DataFrame:
    """n, RMSE, MAE and R² per group; R² is 0 for one row, and 1/0 for a constant target."""
    err = F.col(y) - F.col(p)
    agg = pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("__mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("__sse"),
        (F.var_pop(F.col(y)) * F.count(F.lit(1))).alias("__sst"),
    )
    r2 = (F.when(F.col("n") <= 1, F.lit(0.0))
          .when(F.col("__sst") == 0, F.when(F.col("__sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("__sse") / F.col("__sst")))
    return agg.select(*group, "n", F.sqrt("__mse").alias("rmse"), "mae", r2.alias("r2"))
