"""Spells of unhealthy air and the forecasts that warned of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.columns import KEY, TIME
from smogcast.functions.timeutil import floor_hour
from smogcast.operators.predictions import annotate, is_alert

UNHEALTHY_SCORE = 101


def earliest_warnings(log: DataFrame) -> DataFrame:
    """Per station and forecast hour, when an alerting forecast for it was first made.

    Repeated rows can't change a minimum, so they need not be removed first.
    """
    return annotate(log).where(is_alert()).groupBy(KEY, floor_hour(TIME).alias(TIME)).agg(F.min("created_at").alias("warned_at"))


def unhealthy_episodes(hourly: DataFrame, log: DataFrame) -> DataFrame:
    """Longest runs of consecutive unhealthy hours, each with its peak and its first warning.

    Within a run the hour number grows as fast as the row number, so their
    difference names the run.  The earliest forecast made for any of its hours
    is the first warning if it was made before the run began; otherwise none was.
    """
    rows = hourly.where(F.col("aqi_score") >= UNHEALTHY_SCORE).select(KEY, TIME, "aqi_score", "primary_pollutant")
    rows = rows.join(earliest_warnings(log), [KEY, TIME], "left")
    position = F.row_number().over(Window.partitionBy(KEY).orderBy(TIME))
    rows = rows.withColumn("run", F.unix_seconds(TIME) / 3600 - position)
    peak = F.max_by(F.struct(TIME, "primary_pollutant"), F.struct(F.col("aqi_score"), -F.unix_seconds(TIME)))
    found = rows.groupBy(KEY, "run").agg(
        F.min(TIME).alias("started_at"), F.max(TIME).alias("ended_at"), F.count(F.lit(1)).alias("hours"),
        F.max("aqi_score").alias("peak_score"), peak.alias("peak"), F.min("warned_at").alias("warned_at"))
    found = found.withColumn("first_warning_at", F.when(F.col("warned_at") < F.col("started_at"), F.col("warned_at")))
    lead = (F.unix_micros("started_at") - F.unix_micros("first_warning_at")) / F.lit(3_600_000_000.0)
    return found.select(KEY, "started_at", "ended_at", "hours", "peak_score", F.col(f"peak.{TIME}").alias("peak_time"),
                        "peak.primary_pollutant", "first_warning_at", lead.alias("lead_hours"))
