"""Ranges around forecasts, taken from the errors of earlier forecasts with the same lead time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.columns import HORIZON
from smogcast.functions.scale import clamp_score
from smogcast.session import cut_lineage

#: Shares of earlier errors below and up to the ends of a range.
LOW, HIGH = 0.1, 0.9


def _ranks(total: str, share: float) -> tuple[Column, Column, Column]:
    """The two neighbouring ranks, from 0, that a quantile lies between, and how far it is past the first."""
    place = (F.col(total) - 1) * F.lit(share)
    return F.floor(place), F.ceil(place), place - F.floor(place)


def error_quantiles(errors: DataFrame, months: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Exact quantiles of the errors known before each month, with their number, by lead time.

    ``errors`` has the lead time, ``seen`` (the month of the observation) and ``error``; ``months`` the
    lead times and ``month`` values asked for.  Those without an earlier error are left out.

    Errors are first counted by whole points, at most a thousand a lead time and month.  Only
    the points that hold a wanted rank are then looked into, so no task gathers all errors of a lead time.
    """
    counts = cut_lineage(errors.groupBy(HORIZON, "seen", "error").agg(F.count(F.lit(1)).alias("n")).withColumn("point", F.floor("error")))
    earlier = F.col("seen") < F.col("month")
    points = counts.groupBy(HORIZON, "seen", "point").agg(F.sum("n").alias("n"))
    points = points.join(months, HORIZON).where(earlier).groupBy(HORIZON, "month", "point").agg(F.sum("n").alias("n"))
    own = Window.partitionBy(HORIZON, "month")
    points = points.withColumns({"n_errors": F.sum("n").over(own), "below": F.sum("n").over(own.orderBy("point")) - F.col("n")})
    (low_first, low_next, low_part), (high_first, high_next, high_part) = _ranks("n_errors", low), _ranks("n_errors", high)
    wanted = F.array_distinct(F.array(low_first, low_next, high_first, high_next))
    points = points.withColumn("ranks", F.filter(wanted, lambda r: (r >= F.col("below")) & (r < F.col("below") + F.col("n")))).where(F.size("ranks") > 0).drop("n")

    keys = [HORIZON, "month", "n_errors", "point", "below", "ranks"]
    inside = counts.join(points, [HORIZON, "point"]).where(earlier).groupBy(*keys, "error").agg(F.sum("n").alias("n"))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy(HORIZON, "month", "point").orderBy("error"))
    inside = inside.withColumn("upto", upto).withColumn("rank", F.explode("ranks")).where((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("n")))

    at = {name: F.max(F.when(F.col("rank") == rank, F.col("error"))).alias(name)
          for name, rank in {"l0": low_first, "l1": low_next, "h0": high_first, "h1": high_next}.items()}
    found = inside.groupBy(HORIZON, "month", "n_errors").agg(*at.values())
    return found.select(HORIZON, "month", "n_errors",
                        ((1 - low_part) * F.col("l0") + low_part * F.col("l1")).alias("low_error"),
                        ((1 - high_part) * F.col("h0") + high_part * F.col("h1")).alias("high_error"))


def forecast_ranges(predictions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``n_errors``, ``lower`` and ``upper`` to annotated predictions.

    ``pairs`` holds forecasts with the score observed in their hour.  A forecast made in some
    month learns only from hours before that month.  Without a score or an earlier error it has no range.
    """
    errors = pairs.select(HORIZON, F.trunc("event_time", "month").alias("seen"), (F.col("aqi_score") - F.col("predicted_aqi_score")).alias("error"))
    made = predictions.withColumn("month", F.trunc("created_at", "month"))
    known = error_quantiles(errors, made.select(HORIZON, "month").distinct())
    p = F.col("predicted_aqi_score")
    return made.join(known, [HORIZON, "month"], "left").withColumns({
        "n_errors": F.coalesce("n_errors", F.lit(0).cast("long")),
        "lower": clamp_score(p + F.col("low_error")), "upper": clamp_score(p + F.col("high_error")),
    }).drop("month", "low_error", "high_error")


def range_coverage(ranges: DataFrame, observed: DataFrame) -> DataFrame:
    """By lead time, forecasts with a range and an observed score, and the share of scores within their range."""
    hits = ranges.where(F.col("lower").isNotNull()).withColumn("event_time", F.date_trunc("hour", "event_time")).join(
        observed.where(F.col("aqi_score").isNotNull()).select("station_id", "event_time", "aqi_score"), ["station_id", "event_time"])
    within = F.col("aqi_score").between(F.col("lower"), F.col("upper"))
    return hits.groupBy(HORIZON).agg(F.count(F.lit(1)).alias("n"), F.avg(within.cast("double")).alias("share_within"))
