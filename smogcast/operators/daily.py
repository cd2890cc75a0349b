"""Daily figures of each station: as observed, as first published, and over official averaging periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.columns import KEY, SCORED_POLLUTANTS, TIME
from smogcast.functions import scale
from smogcast.functions.timeutil import local_time

FIGURES = ["hours", "mean_aqi", "max_aqi"]
# Pollutants by the period that their bands are made for: the day's mean, the highest 8-hour mean, the highest hour.
DAY_MEANS, EIGHT_HOUR_MEANS, HOUR_PEAKS = ["pm2_5", "pm10"], ["o3", "co"], ["no2", "so2"]
LEAST_DAY_HOURS, LEAST_OF_EIGHT = 18, 6
# Decimals that official concentrations keep.
DECIMALS = {"pm2_5": 1, "co": 1, "o3": 3}


def daily_figures(zoned: DataFrame) -> DataFrame:
    """Per station and local day: hours, mean and worst index, and the worst hour's category."""
    out = zoned.groupBy(KEY, F.to_date(local_time(TIME, "tz")).alias("local_date")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("aqi_score").alias("mean_aqi"), F.max("aqi_score").alias("max_aqi"))
    return out.withColumn("worst_category", scale.score_category("max_aqi"))


def revised_days(first: DataFrame, final: DataFrame) -> DataFrame:
    """Days whose figures changed between two results of :func:`daily_figures`, with both versions."""
    def named(figures: DataFrame, when: str) -> DataFrame:
        return figures.select(KEY, "local_date", *[F.col(c).alias(f"{when}_{c}") for c in FIGURES], F.col("worst_category").alias(f"{when}_category"))

    both = named(final, "final").join(named(first, "first"), [KEY, "local_date"], "left")
    both = both.withColumn("first_hours", F.coalesce("first_hours", F.lit(0).cast("long")))
    same = [F.col(f"first_{c}").eqNullSafe(F.col(f"final_{c}")) for c in FIGURES]
    return both.where(~(same[0] & same[1] & same[2])).select(KEY, "local_date", *[f"{when}_{c}" for c in [*FIGURES, "category"] for when in ("first", "final")])


def _counted(pollutant: str) -> Column:
    """Concentration in the unit of the pollutant's bands; missing and negative values don't count."""
    value = scale.clean_double(pollutant)
    if pollutant in ("o3", "co"):
        value = scale.to_ppm(value, pollutant)
    elif pollutant in scale.MOLECULAR_WEIGHT:
        value = scale.to_ppb(value, pollutant)
    return F.when(value >= 0, value)


def _cut_off(concentration: Column, decimals: int) -> Column:
    """The value with ``decimals`` decimals, cut and not rounded, once noise beyond the sixth is gone."""
    return F.floor(concentration.cast("decimal(24,6)"), F.lit(decimals)).cast("double")


def official_daily_index(zoned: DataFrame) -> DataFrame:
    """Per station and local day the index over the averaging periods that the bands are made for.

    An 8-hour mean belongs to the day of its first hour, which must have a value.  Above
    the last band its upper end counts.  Days on which no pollutant has enough values have no row.
    """
    rows = zoned.select(KEY, TIME, F.to_date(local_time(TIME, "tz")).alias("local_date"), *[_counted(p).alias(p) for p in SCORED_POLLUTANTS])
    eight = Window.partitionBy(KEY).orderBy(F.unix_seconds(TIME)).rangeBetween(0, 7 * 3600)
    rows = rows.withColumns({f"{p}_8h": F.when(F.col(p).isNotNull() & (F.count(p).over(eight) >= LEAST_OF_EIGHT), F.avg(p).over(eight)) for p in EIGHT_HOUR_MEANS})
    found = {p: F.when(F.count(p) >= LEAST_DAY_HOURS, F.avg(p)) for p in DAY_MEANS}
    found |= {p: F.max(f"{p}_8h") for p in EIGHT_HOUR_MEANS} | {p: F.max(p) for p in HOUR_PEAKS}
    days = rows.groupBy(KEY, "local_date").agg(*[_cut_off(c, DECIMALS.get(p, 0)).alias(p) for p, c in found.items()])
    days = days.withColumns({f"sub_{p}": F.bround(scale.band_index_to_top(p, p), 0) for p in SCORED_POLLUTANTS})
    days = days.withColumn("daily_aqi", F.greatest(*[f"sub_{p}" for p in SCORED_POLLUTANTS])).where(F.col("daily_aqi").isNotNull())
    return days.select(KEY, "local_date", "daily_aqi", scale.score_category("daily_aqi").alias("category"),
                       scale.primary_pollutant({p: f"sub_{p}" for p in SCORED_POLLUTANTS}).alias("main_pollutant"))
