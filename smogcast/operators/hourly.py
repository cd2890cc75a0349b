"""Reductions to one row per key: the hourly series and deduplicated weather.

Each reduction is a hash aggregate with ``max_by`` over an ordering struct, so
Spark combines rows map-side before the shuffle.  A station that reports many
times an hour is spread over its hour keys instead of landing in one task.
Struct ordering puts NULL below any value, which is the "null lowest" rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.columns import KEY, POLLUTANTS, TIME, WEATHER
from smogcast.functions.scale import clean_double, score_readings
from smogcast.functions.timeutil import floor_hour

# Weather sources ranked for tie-breaks: a cached value beats a current one beats a forecast.
WEATHER_SOURCE_RANK = {"cache": 3, "current": 2, "forecast": 1}

# Of copies equal in station and times, the one with the larger values in this order is preferred.
COPY_ORDER = ["pm2_5", "pm10", "o3", "co", "no2", "so2", "no", "nh3", "ow_aqi"]

HOURLY_COLUMNS = [KEY, TIME, "ow_aqi", *POLLUTANTS, "aqi_score", "aqi_category", "primary_pollutant"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order`` tuple."""
    agg = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("__kept")
    return df.groupBy(*keys).agg(agg).select(*keys, "__kept.*")


def source_rank(col: str = "source") -> Column:
    mapping = F.create_map(*[x for k, v in WEATHER_SOURCE_RANK.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, F.col(col)), F.lit(0))


def hourly_series(air: DataFrame) -> DataFrame:
    """One scored reading per station and UTC hour, the last-arrived version winning.

    Ties on arrival go to the later original time, then the larger pollutant
    values in the order pm2_5, pm10, o3, co, no2, so2, no, nh3.  Scores are
    recomputed from the kept pollutants; stored scores are ignored.
    """
    cleaned = air.select(
        KEY,
        floor_hour(TIME).alias("__hour"),
        F.col(TIME).alias("__orig_time"),
        "ingested_at",
        F.col("ow_aqi").cast("int").alias("ow_aqi"),
        *[clean_double(p).alias(p) for p in POLLUTANTS],
    ).where(F.col("__hour").isNotNull())
    order = [F.col(c) for c in ["ingested_at", "__orig_time", *COPY_ORDER]]
    kept = latest_per_key(cleaned, [KEY, "__hour"], order, ["ow_aqi", *POLLUTANTS])
    kept = kept.withColumnRenamed("__hour", TIME)
    return score_readings(kept).select(*HOURLY_COLUMNS)


def weather_instants(weather: DataFrame) -> DataFrame:
    """Weather reduced to one row per station and instant.

    Greatest ``ingested_at`` wins, then source cache > current > forecast,
    then the greater temperature.
    """
    cleaned = weather.select(
        KEY, TIME, "ingested_at", source_rank().alias("__src"),
        *[clean_double(c).alias(c) for c in WEATHER],
    ).where(F.col(TIME).isNotNull())
    order = [F.col("ingested_at"), F.col("__src"), F.col("temp")] + [F.col(c) for c in WEATHER[1:]]
    return latest_per_key(cleaned, [KEY, TIME], order, WEATHER)


def weather_hourly(weather: DataFrame, start, end) -> DataFrame:
    """Weather rows with ``start <= event_time <= end``, floored to the hour, last arrival kept.

    Ties go to the later original time, then source cache > current > forecast,
    then the greater temperature (NULL lowest).
    """
    start = F.lit(start).cast("timestamp") if not isinstance(start, Column) else start
    end = F.lit(end).cast("timestamp") if not isinstance(end, Column) else end
    cleaned = weather.where(F.col(TIME).between(start, end)).select(
        KEY, floor_hour(TIME).alias("__hour"), F.col(TIME).alias("__orig_time"), "ingested_at",
        source_rank().alias("__src"), *[clean_double(c).alias(c) for c in WEATHER],
    )
    order = [F.col("ingested_at"), F.col("__orig_time"), F.col("__src"), F.col("temp")] + [
        F.col(c) for c in WEATHER[1:]
    ]
    kept = latest_per_key(cleaned, [KEY, "__hour"], order, WEATHER)
    return kept.withColumnRenamed("__hour", TIME).select(KEY, TIME, *WEATHER)
