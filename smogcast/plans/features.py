"""The model feature table: hourly scored readings, nearest weather, calendar and lags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.columns import CALENDAR, HORIZON, KEY, LAGS, POLLUTANTS, TIME, WEATHER
from smogcast.functions.timeutil import calendar_columns, valid_zone
from smogcast.operators.asof import asof_nearest
from smogcast.operators.lags import lag_features

WEATHER_TOLERANCE_SECONDS = 90 * 60

FEATURE_TABLE_COLUMNS = [
    KEY, TIME, "ow_aqi", *POLLUTANTS, *WEATHER, *CALENDAR, *LAGS, HORIZON,
    "aqi_score", "aqi_category", "primary_pollutant",
]


def station_zones(stations: DataFrame) -> DataFrame:
    """station_id with its validated zone (UTC when not an IANA name)."""
    return stations.select(KEY, valid_zone("timezone").alias("tz"))


def with_zone(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach each row's station zone; stations missing from the registry use UTC."""
    zones = station_zones(stations)
    out = df.join(zones, on=KEY, how="left")
    return out.withColumn("tz", F.coalesce(F.col("tz"), F.lit("UTC")))


def with_calendar(df: DataFrame, stations: DataFrame) -> DataFrame:
    out = with_zone(df, stations)
    return out.withColumns(calendar_columns(TIME, "tz")).drop("tz")


def nearest_weather(readings: DataFrame, weather_instants: DataFrame) -> DataFrame:
    """Readings with the seven weather columns of the nearest observation within 90 minutes."""
    return asof_nearest(readings, weather_instants, KEY, TIME, WEATHER, WEATHER_TOLERANCE_SECONDS,
                        right_time_name="weather_time")


def build_feature_table(hourly: DataFrame, weather_instants: DataFrame, stations: DataFrame,
                        horizon: int = 0) -> DataFrame:
    """Join nearest weather, add local calendar parts and lags to an hourly series.

    One shuffle on the station key serves the as-of join and the lag windows.
    """
    joined = nearest_weather(hourly, weather_instants).drop("weather_time")
    joined = with_calendar(joined, stations)
    feats = lag_features(joined, KEY, TIME).withColumn(HORIZON, F.lit(horizon).cast("int"))
    return feats.select(*FEATURE_TABLE_COLUMNS)
