"""Jobs over the model feature table and its one-pass profile report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.columns import KEY, MODEL_FEATURES, TARGET, TIME, WEATHER
from smogcast.jobs.common import features, hourly, tables
from smogcast.operators import drift, profile, quality
from smogcast.operators.hourly import weather_instants
from smogcast.plans.features import nearest_weather
from smogcast.plans.training import labelled, temporal_split
from smogcast.session import run_dir
from smogcast.sources import store


def asof_weather(spark: SparkSession, base: str) -> DataFrame:
    """Each hourly reading with its station's nearest weather observation within 90 minutes."""
    t = tables(spark, base)
    readings = hourly(t).select(KEY, TIME)
    return nearest_weather(readings, weather_instants(t.weather_obs)).select(KEY, TIME, "weather_time", *WEATHER)


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The model feature table: scored hourly readings, nearest weather, calendar and lags."""
    return features(tables(spark, base))


def weather_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of each station's feature rows with any weather, and the implied strategy."""
    return quality.weather_coverage(features(tables(spark, base)))


def missingness(spark: SparkSession, base: str) -> DataFrame:
    """Percent of each station's feature rows missing each weather measurement."""
    return profile.missingness(features(tables(spark, base)))


def correlations(spark: SparkSession, base: str) -> DataFrame:
    """The twelve features most correlated with the score, per station."""
    return profile.correlations(features(tables(spark, base)))


def eda_sections(feats: DataFrame) -> dict[str, DataFrame]:
    """The profile report as named tables computed from one feature table."""
    return {
        "coverage": profile.coverage(feats),
        "missingness": profile.missingness(feats),
        "score_distribution": profile.score_distribution(feats),
        "category_counts": profile.category_counts(feats),
        "pollutant_counts": profile.pollutant_counts(feats),
        "pollutant_summary": profile.pollutant_summary(feats),
        "hourly_profile": profile.hourly_profile(feats),
        "weekday_profile": profile.weekday_profile(feats),
        "correlations": profile.correlations(feats),
        "worst_hours": profile.worst_hours(feats),
    }


def _long(section: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """A section in long form: (section, station_id, item, metric, value)."""
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit(None).cast("string")
    metrics = [c for c in df.columns if c not in (KEY, *keys)]
    text_metrics = [c for c in metrics if dict(df.dtypes)[c] in ("string", "timestamp", "date")]
    num_metrics = [c for c in metrics if c not in text_metrics]
    pairs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"),
                      F.lit(None).cast("string").alias("text")) for c in num_metrics]
    pairs += [F.struct(F.lit(c).alias("metric"), F.lit(None).cast("double").alias("value"),
                       F.col(c).cast("string").alias("text")) for c in text_metrics]
    out = df.select(KEY, item.alias("item"), F.explode(F.array(*pairs)).alias("m"))
    return out.select(F.lit(section).alias("section"), KEY, "item", "m.metric", "m.value", "m.text")


SECTION_KEYS = {
    "coverage": [], "missingness": ["column_name"], "score_distribution": [],
    "category_counts": ["aqi_category"], "pollutant_counts": ["primary_pollutant"],
    "pollutant_summary": ["pollutant"], "hourly_profile": ["hour"], "weekday_profile": ["weekday", "day_name"],
    "correlations": ["feature"], "worst_hours": ["rank"],
}


def eda_report(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the hourly feature data as one long table of (section, station, item, metric, value).

    The feature table is built and stored once, so every section reads just its
    columns instead of recomputing the joins and windows.
    """
    t = tables(spark, base)
    feats = store.overwrite_snapshot(features(t), f"{run_dir(spark, 'eda_report')}/features")
    sections = eda_sections(feats)
    out = None
    for name, df in sections.items():
        part = _long(name, df, SECTION_KEYS[name])
        out = part if out is None else out.unionByName(part)
    return out


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each station's holdout inputs have moved from its training inputs."""
    rows = temporal_split(labelled(features(tables(spark, base))))
    return drift.feature_drift(rows, [TARGET, *MODEL_FEATURES])
