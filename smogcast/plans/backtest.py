"""Replay of past forecasts with only what was known when each could have been made.

An origin is one landed pollution forecast; its ``fetch_id`` takes the place of
the station in the forecast operators, so one run replays all origins at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.columns import HORIZON, KEY, POLLUTANTS, TIME, WEATHER
from smogcast.functions.timeutil import floor_hour
from smogcast.operators.hourly import hourly_series, latest_per_key
from smogcast.operators.profile import top_n
from smogcast.plans.features import WEATHER_TOLERANCE_SECONDS, with_calendar
from smogcast.plans.forecast import FORECAST_FEED, MAX_HORIZON, SEED_HISTORY_ROWS, seeds
from smogcast.session import cut_lineage
from smogcast.sources import payloads as pl

ORIGIN = ["fetch_id", KEY, "requested_at"]
PROMPT_SECONDS = 24 * 3600


def origin_steps(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """The forecast hours of every past pollution forecast, numbered from 1.

    Of responses to one request the first to land counts, with the first item of each hour.
    """
    payloads = payloads.where(F.col("feed") == FORECAST_FEED)
    requests = payloads.groupBy("fetch_id").agg(F.min("requested_at").alias("requested_at"))
    # Stored, for both the first responses and their steps are read from it.
    rows = cut_lineage(pl.parse_pollution(payloads, stations).join(requests, "fetch_id").select(*ORIGIN, TIME, "landed_at", "item_index", *POLLUTANTS))
    first = rows.groupBy(KEY, "requested_at").agg(F.min(F.struct("landed_at", "fetch_id")).alias("first"))
    rows = rows.join(first.select(F.col("first.fetch_id").alias("fetch_id")), "fetch_id", "left_semi")
    rows = latest_per_key(rows, [*ORIGIN, TIME], [-F.col("item_index")], POLLUTANTS)
    return top_n(rows, ["fetch_id"], [F.col(TIME).asc()], MAX_HORIZON, rank_col=HORIZON)


def with_known_weather(steps: DataFrame, payloads: DataFrame) -> DataFrame:
    """Attach to each step the nearest forecast weather that had landed at the request.

    Each weather row is looked up under the two spans of time that it can be
    near to, so the join is by key and no station's rows meet in one task.
    Equally near rows: the earlier time, then the newest landing.
    """
    width = 2 * WEATHER_TOLERANCE_SECONDS
    weather = pl.parse_forecast_weather(payloads).withColumnsRenamed({TIME: "weather_time", "fetch_id": "weather_fetch"})
    at = F.unix_seconds("weather_time")
    spans = F.array_distinct(F.array(F.floor((at - WEATHER_TOLERANCE_SECONDS) / width), F.floor((at + WEATHER_TOLERANCE_SECONDS) / width)))
    weather = weather.withColumn("span", F.explode(spans))
    gap = F.abs(F.unix_seconds("weather_time") - F.unix_seconds(TIME))
    near = steps.select(*ORIGIN, TIME, F.floor(F.unix_seconds(TIME) / width).alias("span")).join(weather, [KEY, "span"]).where(
        (F.col("landed_at") <= F.col("requested_at")) & (gap <= WEATHER_TOLERANCE_SECONDS))
    order = F.struct(gap, F.unix_seconds("weather_time"), -F.unix_micros("landed_at"), -F.col("weather_fetch"), F.col("item_index"))
    nearest = near.groupBy("fetch_id", TIME).agg(F.min_by(F.struct(*WEATHER), order).alias("nearest"))
    return steps.join(nearest.select("fetch_id", TIME, "nearest.*"), ["fetch_id", TIME], "left")


def known_seeds(origins: DataFrame, air: DataFrame) -> DataFrame:
    """Per origin (as ``station_id``) the last scores of the hourly series as it stood at the request.

    Most hours are known within a day.  The last ``SEED_HISTORY_ROWS`` of those at least a day old
    bound how far back an origin must look, so it reads some days of readings and never
    a station's whole history, while late readings still count from their arrival on.
    """
    air = air.where(F.col(TIME).isNotNull()).withColumn("known_at", F.greatest(TIME, "ingested_at"))
    hours = air.groupBy(KEY, floor_hour(TIME).alias("hour")).agg(F.min("known_at").alias("known_at"))
    prompt = hours.where(F.unix_seconds("known_at") <= F.unix_seconds("hour") + PROMPT_SECONDS)
    by_hour = Window.partitionBy(KEY).orderBy("hour")
    bounds = prompt.select(KEY, F.unix_seconds("hour").alias("at"), F.struct(F.lag("hour", SEED_HISTORY_ROWS - 1).over(by_hour).alias("low")).alias("bound"))
    asked = origins.select(KEY, (F.unix_seconds("requested_at") - PROMPT_SECONDS).alias("at"), "fetch_id", "requested_at")
    # At equal times hours sort before requests, for their bound is not null.
    so_far = Window.partitionBy(KEY).orderBy("at", F.col("fetch_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    asked = bounds.unionByName(asked, allowMissingColumns=True).withColumn("bound", F.last("bound", ignorenulls=True).over(so_far))
    first = hours.groupBy(KEY).agg(F.min("hour").alias("first_hour"))
    asked = asked.where(F.col("fetch_id").isNotNull()).join(first, KEY).withColumn("low", F.coalesce("bound.low", "first_hour"))
    days = F.when(F.col("low") <= F.col("requested_at"), F.sequence(F.to_date("low"), F.to_date("requested_at")))
    asked = asked.select(KEY, "fetch_id", "requested_at", "low", F.explode(days).alias("day"))
    known = air.withColumn("day", F.to_date(TIME)).join(asked, [KEY, "day"]).where(
        (F.col("known_at") <= F.col("requested_at")) & (F.col(TIME) >= F.col("low")))
    return seeds(hourly_series(known.drop(KEY).withColumnRenamed("fetch_id", KEY)))


def replay_inputs(payloads: DataFrame, stations: DataFrame, air: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Future rows (stored) and seeds of all origins; ``station_id`` holds the origin and ``station`` the station."""
    steps = cut_lineage(with_calendar(with_known_weather(origin_steps(payloads, stations), payloads), stations))
    future = steps.withColumnRenamed(KEY, "station").withColumnRenamed("fetch_id", KEY)
    return future, known_seeds(steps.select(*ORIGIN).distinct(), air)
