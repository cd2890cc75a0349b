"""Jobs over stored readings: scoring, the hourly series, calendar, lags and profiles.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.columns import KEY, SCORED_POLLUTANTS, TIME
from smogcast.functions import scale
from smogcast.functions.timeutil import display_time
from smogcast.jobs.common import AS_OF, hourly, newest_per_station, tables
from smogcast.operators.daily import daily_figures, official_daily_index, revised_days
from smogcast.operators.hourly import hourly_series
from smogcast.operators.lags import lag_features
from smogcast.plans.features import with_calendar, with_zone
from smogcast.operators import profile, quality
from smogcast.operators.profile import top_n
from smogcast.sources.tables import read

# --- scoring of every stored row -------------------------------------------------------

def gas_units(spark: SparkSession, base: str) -> DataFrame:
    """Gas concentrations of every stored reading in the units of the index bands."""
    air = tables(spark, base).air_history
    c = scale.clean_double
    return air.select(
        KEY, TIME,
        scale.to_ppm(c("o3"), "o3").alias("o3_ppm"),
        scale.to_ppm(c("co"), "co").alias("co_ppm"),
        scale.to_ppb(c("no2"), "no2").alias("no2_ppb"),
        scale.to_ppb(c("so2"), "so2").alias("so2_ppb"),
    )


def sub_indices(spark: SparkSession, base: str) -> DataFrame:
    """Per-pollutant sub-indices of every stored reading."""
    air = tables(spark, base).air_history
    return air.select(KEY, TIME, *[scale.sub_index(p, p).alias(f"sub_{p}") for p in SCORED_POLLUTANTS])


def _subs(air: DataFrame) -> DataFrame:
    return air.withColumns({f"__s_{p}": scale.sub_index(p, p) for p in SCORED_POLLUTANTS})


def aqi_score(spark: SparkSession, base: str) -> DataFrame:
    """Component index score of every stored reading; stored scores are ignored."""
    df = _subs(tables(spark, base).air_history)
    score = scale.component_score([F.col(f"__s_{p}") for p in SCORED_POLLUTANTS])
    return df.select(KEY, TIME, "ingested_at", score.alias("component_score"))


def primary_pollutant(spark: SparkSession, base: str) -> DataFrame:
    """The pollutant driving each stored reading's index."""
    df = _subs(tables(spark, base).air_history)
    primary = scale.primary_pollutant({p: f"__s_{p}" for p in SCORED_POLLUTANTS})
    return df.select(KEY, TIME, "ingested_at", primary.alias("primary"))


def provider_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Final score of every stored reading: component score, else the provider level's score."""
    df = _subs(tables(spark, base).air_history)
    comp = scale.component_score([F.col(f"__s_{p}") for p in SCORED_POLLUTANTS])
    return df.select(
        KEY, TIME, "ingested_at",
        scale.final_score(comp, "ow_aqi").alias("aqi_score"),
        comp.isNull().alias("used_fallback"),
    )


def normalize_time(spark: SparkSession, base: str) -> DataFrame:
    """Provider epoch seconds as UTC instants, checked against the stored event times."""
    air = tables(spark, base).air_history
    utc = F.timestamp_seconds(F.col("unix_ts"))
    return (
        air.groupBy(KEY, "unix_ts")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count_if(~F.col(TIME).eqNullSafe(utc)).alias("n_mismatch"))
        .select(KEY, "unix_ts", F.timestamp_seconds("unix_ts").alias("utc_time"), "n_rows", "n_mismatch")
    )


def scan_table(spark: SparkSession, base: str) -> DataFrame:
    """Stored history read with its declared schema (missing table reads as empty)."""
    air = read(spark, base, "air_history")
    return air.select(KEY, TIME, "ingested_at", "ow_aqi", "pm2_5", "pm10", "aqi_score")


# --- the hourly series ------------------------------------------------------------------

def hourly_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One rescored reading per station and UTC hour, the last-arrived version winning."""
    return hourly(tables(spark, base))


def station_daily_aqi(spark: SparkSession, base: str) -> DataFrame:
    """Per station and local day: hours, mean and worst index, and the worst hour's category."""
    t = tables(spark, base)
    return daily_figures(with_zone(hourly(t), t.stations))


def daily_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Days whose figures changed through readings that arrived more than 24 hours late."""
    t = tables(spark, base)
    prompt = t.air_history.where(F.col("ingested_at") <= F.col(TIME) + F.expr("INTERVAL 24 HOURS"))
    first, final = (daily_figures(with_zone(hourly_series(air), t.stations)) for air in (prompt, t.air_history))
    return revised_days(first, final)


def regulatory_daily_aqi(spark: SparkSession, base: str) -> DataFrame:
    """Daily index over the averaging periods of the bands, comparable with official figures."""
    t = tables(spark, base)
    return official_daily_index(with_zone(hourly(t), t.stations))


def time_features(spark: SparkSession, base: str) -> DataFrame:
    """Local calendar parts of each hourly reading in its station's zone."""
    t = tables(spark, base)
    return with_calendar(hourly(t).select(KEY, TIME), t.stations)


def display_times(spark: SparkSession, base: str) -> DataFrame:
    """Local display time text and zone name of each hourly reading."""
    t = tables(spark, base)
    df = with_zone(hourly(t).select(KEY, TIME), t.stations)
    return df.select(KEY, TIME, display_time(TIME, "tz").alias("event_time_local"),
                     F.col("tz").alias("event_timezone"))


def _lagged(spark, base) -> DataFrame:
    return lag_features(hourly(tables(spark, base)), KEY, TIME)


def lag_feature(spark: SparkSession, base: str) -> DataFrame:
    """Previous-row score of each hourly reading."""
    return _lagged(spark, base).select(KEY, TIME, "aqi_lag_1h")


def rolling_means(spark: SparkSession, base: str) -> DataFrame:
    """Means of the previous 3 and 24 hourly scores, excluding the current row."""
    return _lagged(spark, base).select(KEY, TIME, "aqi_rolling_3h", "aqi_rolling_24h")


def change_rate(spark: SparkSession, base: str) -> DataFrame:
    """Hourly score minus its lag feature."""
    return _lagged(spark, base).select(KEY, TIME, "aqi_change_rate")


# --- top-k and latest -------------------------------------------------------------------

def recent_rows(spark: SparkSession, base: str, n: int = 24) -> DataFrame:
    """The last ``n`` hourly readings of each station, rank 1 the newest."""
    h = hourly(tables(spark, base))
    out = top_n(h, [KEY], [F.col(TIME).desc()], n)
    return out.select(KEY, "rank", TIME, "aqi_score", "aqi_category")


def latest_reading(spark: SparkSession, base: str) -> DataFrame:
    """Each station's newest hourly reading with its local display time."""
    t = tables(spark, base)
    newest = newest_per_station(hourly(t).select(KEY, TIME, "aqi_score", "aqi_category",
                                                  "primary_pollutant", "pm2_5"))
    df = with_zone(newest, t.stations)
    return df.select(KEY, TIME, "aqi_score", "aqi_category", "primary_pollutant", "pm2_5",
                     display_time(TIME, "tz").alias("event_time_local"), F.col("tz").alias("event_timezone"))


def worst_hours(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring hours of each station; earlier hours win ties."""
    return profile.worst_hours(hourly(tables(spark, base)), n)


# --- profiles ---------------------------------------------------------------------------

def dataset_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Row count and first and last hour of each station's hourly series."""
    return profile.coverage(hourly(tables(spark, base)))


def score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated percentiles and max of hourly scores."""
    return profile.score_distribution(hourly(tables(spark, base)))


def score_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate score percentiles per station (rank error about 1/accuracy of n)."""
    return profile.approx_quantiles(hourly(tables(spark, base)), accuracy)


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hours per index category for each station."""
    return profile.category_counts(hourly(tables(spark, base)))


def pollutant_counts(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent primary pollutants of each station."""
    return profile.pollutant_counts(hourly(tables(spark, base)), n)


def pollutant_summary(spark: SparkSession, base: str) -> DataFrame:
    """n, mean, sample deviation, min, median and max of seven pollutants per station."""
    return profile.pollutant_summary(hourly(tables(spark, base)))


def hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Score statistics by local hour of day, per station."""
    t = tables(spark, base)
    return profile.hourly_profile(with_calendar(hourly(t), t.stations))


def weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    """Score statistics by local weekday (Monday 0), per station."""
    t = tables(spark, base)
    return profile.weekday_profile(with_calendar(hourly(t), t.stations))


# --- continuity and freshness ---------------------------------------------------------

def missing_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hours with no reading inside each station's observed span."""
    return quality.gap_hours(hourly(tables(spark, base)))


def continuity(spark: SparkSession, base: str, start: str = "2026-01-01 00:00:00",
               end: str = "2026-01-31 23:00:00") -> DataFrame:
    """Expected, observed and missing hours of each station for a window."""
    return quality.continuity(hourly(tables(spark, base)), start, end)


def freshness(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Age in minutes of each station's newest reading, and whether it is fresh."""
    t = tables(spark, base)
    return quality.freshness(t.stations.select(KEY), hourly(t), as_of)


def history_stats(spark: SparkSession, base: str) -> DataFrame:
    """Seed summary of each station's recent history for forecasting."""
    t = tables(spark, base)
    return quality.history_stats(t.stations.select(KEY), hourly(t))

