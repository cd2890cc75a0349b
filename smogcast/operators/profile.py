"""Profiling aggregates of an hourly series or feature table, grouped by station.

Exact percentiles and medians use Spark's ``percentile`` aggregate, whose
partial state is a map from distinct value to count.  Readings carry a fixed
resolution (two decimals), so that state is bounded by the number of distinct
values, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.columns import KEY, LAGS, POLLUTANTS, SUMMARY_POLLUTANTS, TIME, WEATHER
from smogcast.functions.timeutil import day_name

PERCENTILES = [0.10, 0.25, 0.50, 0.75, 0.90]
PERCENTILE_NAMES = ["p10", "p25", "p50", "p75", "p90"]


def top_n(df: DataFrame, partition: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per partition by ``order``, numbered from 1.

    Spark plans the ``row_number`` filter as a per-group limit, so only ``n``
    rows per group survive past the sort.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def coverage(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"), F.min(TIME).alias("first_time"),
                                   F.max(TIME).alias("last_time"))


def score_distribution(hourly: DataFrame) -> DataFrame:
    out = hourly.groupBy(KEY).agg(
        F.count("aqi_score").alias("n"), F.avg("aqi_score").alias("mean"),
        F.stddev_samp("aqi_score").alias("std"), F.min("aqi_score").alias("min"),
        F.percentile("aqi_score", F.array(*[F.lit(p) for p in PERCENTILES])).alias("__p"),
        F.max("aqi_score").alias("max"),
    )
    return out.select(KEY, "n", "mean", "std", "min",
                      *[F.col("__p")[i].alias(nm) for i, nm in enumerate(PERCENTILE_NAMES)], "max")


def approx_quantiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    out = hourly.groupBy(KEY).agg(
        F.count("aqi_score").alias("n"),
        F.percentile_approx("aqi_score", PERCENTILES, accuracy).alias("__p"),
    )
    return out.select(KEY, "n", *[F.col("__p")[i].alias(nm) for i, nm in enumerate(PERCENTILE_NAMES)])


def category_counts(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy(KEY, "aqi_category").agg(F.count(F.lit(1)).alias("hours"))


def pollutant_counts(hourly: DataFrame, n: int = 10) -> DataFrame:
    counts = hourly.groupBy(KEY, "primary_pollutant").agg(F.count(F.lit(1)).alias("hours"))
    out = top_n(counts, [KEY], [F.col("hours").desc(), F.col("primary_pollutant").asc()], n)
    return out.select(KEY, "primary_pollutant", "hours", "rank")


def pollutant_summary(hourly: DataFrame) -> DataFrame:
    long = hourly.unpivot([KEY], SUMMARY_POLLUTANTS, "pollutant", "value").where(F.col("value").isNotNull())
    return long.groupBy(KEY, "pollutant").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.median("value").alias("median"), F.max("value").alias("max"),
    )


def score_profile(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(KEY, *keys).agg(
        F.avg("aqi_score").alias("mean"), F.min("aqi_score").alias("min"),
        F.max("aqi_score").alias("max"), F.count("aqi_score").alias("count"),
    )


def hourly_profile(calendar_rows: DataFrame) -> DataFrame:
    return score_profile(calendar_rows, ["hour"])


def weekday_profile(calendar_rows: DataFrame) -> DataFrame:
    return score_profile(calendar_rows.withColumn("day_name", day_name(F.col("weekday"))), ["weekday", "day_name"])


def worst_hours(hourly: DataFrame, n: int = 10) -> DataFrame:
    out = top_n(hourly, [KEY], [F.col("aqi_score").desc(), F.col(TIME).asc()], n)
    return out.select(KEY, "rank", TIME, "aqi_score", "aqi_category", "primary_pollutant")


def missingness(features: DataFrame) -> DataFrame:
    """Percent of each station's feature rows missing each weather column."""
    long = features.select(KEY, *[F.col(c).cast("double") for c in WEATHER]).unpivot(
        [KEY], WEATHER, "column_name", "value")
    return long.groupBy(KEY, "column_name").agg(
        (F.avg(F.col("value").isNull().cast("double")) * 100.0).alias("missing_pct"))


CORRELATION_FIXED = ["hour", "weekday", *LAGS]


def correlations(features: DataFrame, n: int = 12, max_missing: float = 0.5) -> DataFrame:
    """Pearson r of candidate features with the score, top ``n`` by |r| per station.

    Measurements missing in more than ``max_missing`` of a station's rows are
    not candidates.  r uses rows where both sides are present and is NULL with
    fewer than two such rows or a constant side.
    """
    candidates = POLLUTANTS + WEATHER + CORRELATION_FIXED
    long = features.select(KEY, F.col("aqi_score").cast("double").alias("y"),
                           *[F.col(c).cast("double") for c in candidates]).unpivot(
        [KEY, "y"], candidates, "feature", "x")
    stats = long.groupBy(KEY, "feature").agg(
        F.avg(F.col("x").isNull().cast("double")).alias("__miss"),
        F.count(F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), 1)).alias("__n"),
        F.regr_sxy("y", "x").alias("__sxy"), F.regr_sxx("y", "x").alias("__sxx"),
        F.regr_syy("y", "x").alias("__syy"),
    )
    measured = F.col("feature").isin(POLLUTANTS + WEATHER)
    stats = stats.where(~measured | (F.col("__miss") <= max_missing))
    r = F.when((F.col("__n") >= 2) & (F.col("__sxx") > 0) & (F.col("__syy") > 0),
               F.col("__sxy") / F.sqrt(F.col("__sxx") * F.col("__syy")))
    stats = stats.withColumn("r", r)
    out = top_n(stats, [KEY], [F.abs(F.col("r")).desc_nulls_last(), F.col("feature").asc()], n)
    return out.select(KEY, "feature", "r", "rank")
