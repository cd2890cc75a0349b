"""Shared building blocks for the jobs: reading tables and the derived series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.columns import KEY, TIME
from smogcast.operators.hourly import hourly_series, weather_instants
from smogcast.plans.features import build_feature_table
from smogcast.session import prepare
from smogcast.sources.tables import Tables

# Fixed evaluation instant of the reports; the jobs never read the clock.
AS_OF = "2026-07-01 00:00:00"


def tables(spark: SparkSession, base: str) -> Tables:
    prepare(spark)
    return Tables(spark, base)


def hourly(t: Tables) -> DataFrame:
    """The hourly series of stored readings."""
    return hourly_series(t.air_history)


def features(t: Tables) -> DataFrame:
    """The model feature table built from stored readings and weather."""
    return build_feature_table(hourly(t), weather_instants(t.weather_obs), t.stations)


def newest_per_station(df: DataFrame) -> DataFrame:
    """Each station's row with the latest event time, by a map-side-combined aggregate."""
    cols = [c for c in df.columns if c != KEY]
    return df.groupBy(KEY).agg(F.max_by(F.struct(*cols), F.col(TIME)).alias("__n")).select(KEY, "__n.*")


def clamp_n(n: int | None, default: int, lo: int, hi: int) -> int:
    n = default if n is None else int(n)
    return max(lo, min(hi, n))
