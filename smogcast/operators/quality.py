"""Data-quality operators: gaps, continuity, coverage, freshness and recent history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.columns import KEY, TIME, WEATHER

HOUR_MICROS = 3_600_000_000


def gap_hours(hourly: DataFrame) -> DataFrame:
    """Missing hours between consecutive readings of each station.

    Each row looks at the next row of its series and emits only the hours
    strictly between them, so no full grid is built and no anti join is needed.
    """
    w = Window.partitionBy(KEY).orderBy(TIME)
    nxt = F.lead(TIME).over(w)
    gaps = hourly.select(KEY, TIME, nxt.alias("__next")).where(
        F.col("__next") > F.col(TIME) + F.expr("INTERVAL 1 HOUR"))
    grid = F.sequence(F.col(TIME) + F.expr("INTERVAL 1 HOUR"), F.col("__next") - F.expr("INTERVAL 1 HOUR"),
                      F.expr("INTERVAL 1 HOUR"))
    return gaps.select(KEY, F.explode(grid).alias(TIME))


def continuity(hourly: DataFrame, start: str, end: str) -> DataFrame:
    """Expected hours of the window, distinct hours held (all time) and window hours missing."""
    s = F.lit(start).cast("timestamp")
    e = F.lit(end).cast("timestamp")
    expected = F.floor((F.unix_micros(F.date_trunc("hour", e)) - F.unix_micros(F.date_trunc("hour", s)))
                       / F.lit(HOUR_MICROS)).cast("long") + 1
    agg = hourly.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.count_if(F.col(TIME).between(s, e)).alias("__inside"),
    )
    return agg.select(KEY, expected.alias("expected_hours"), "observed_hours",
                      (expected - F.col("__inside")).alias("missing_hours"))


def weather_coverage(features: DataFrame) -> DataFrame:
    """Share of feature rows carrying any weather value, and the strategy it implies."""
    any_weather = F.coalesce(*[F.col(c) for c in WEATHER]).isNotNull().cast("double")
    out = features.groupBy(KEY).agg(F.coalesce(F.avg(any_weather), F.lit(0.0)).alias("coverage"))
    return out.withColumn("strategy", F.when(F.col("coverage") >= 0.5, "cached").otherwise("sparse"))


def freshness(stations: DataFrame, hourly: DataFrame, as_of: str, fresh_minutes: float = 180.0) -> DataFrame:
    """Newest reading time, its age in minutes (at least 0) and 'fresh' / 'stale' / 'unknown'."""
    latest = hourly.groupBy(KEY).agg(F.max(TIME).alias("latest_time"))
    df = stations.join(latest, on=KEY, how="left")
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("latest_time")) / F.lit(60_000_000.0)
    df = df.withColumn("age_minutes", F.when(F.col("latest_time").isNotNull(), F.greatest(age, F.lit(0.0))))
    status = (F.when(F.col("latest_time").isNull(), "unknown")
              .when(F.col("age_minutes") <= fresh_minutes, "fresh").otherwise("stale"))
    return df.select(KEY, "latest_time", "age_minutes", status.alias("status"))


def recent_values(hourly: DataFrame, window_rows: int = 48, keep: int = 24) -> DataFrame:
    """Per station the non-null scores among its last ``window_rows`` rows, the last ``keep`` kept.

    ``pos`` numbers them from the newest (1).  The row-number filters become a
    per-group limit, so at most ``window_rows`` rows per station reach the result.
    """
    w = Window.partitionBy(KEY).orderBy(F.col(TIME).desc())
    last = hourly.select(KEY, TIME, "aqi_score").withColumn("__rn", F.row_number().over(w))
    last = last.where((F.col("__rn") <= window_rows) & F.col("aqi_score").isNotNull())
    last = last.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= keep)
    return last.select(KEY, TIME, "aqi_score", "pos")


def history_stats(stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Last score, means of the last 3 and 24 scores and the last change; defaults without history."""
    v = recent_values(hourly)
    s = F.col("aqi_score")
    agg = v.groupBy(KEY).agg(
        F.max(F.when(F.col("pos") == 1, s)).alias("__last"),
        F.max(F.when(F.col("pos") == 2, s)).alias("__prev"),
        F.avg(F.when(F.col("pos") <= 3, s)).alias("__m3"),
        F.avg(s).alias("__m24"),
    )
    df = stations.join(agg, on=KEY, how="left")
    return df.select(
        KEY,
        F.coalesce("__last", F.lit(100.0)).alias("aqi_lag_1h"),
        F.coalesce("__m3", F.lit(100.0)).alias("aqi_rolling_3h"),
        F.coalesce("__m24", F.lit(100.0)).alias("aqi_rolling_24h"),
        F.coalesce(F.col("__last") - F.col("__prev"), F.lit(0.0)).alias("aqi_change_rate"),
    )
