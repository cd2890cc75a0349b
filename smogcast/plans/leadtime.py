"""Examples of what is known when a forecast is made, for every lead time up to three days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.columns import CALENDAR, HORIZON, KEY, LAGS, TIME
from smogcast.plans.features import with_calendar
from smogcast.plans.forecast import MAX_HORIZON
from smogcast.plans.training import temporal_split

LEAD_FEATURES = [*CALENDAR, *LAGS, HORIZON]


def known_at_origin(hourly: DataFrame) -> DataFrame:
    """Lag features as a forecast made right after each row sees them: the row's own score is the last known one."""
    rows = Window.partitionBy(KEY).orderBy(TIME)
    score = F.col("aqi_score")
    return hourly.withColumns({
        "aqi_lag_1h": score,
        "aqi_rolling_3h": F.avg(score).over(rows.rowsBetween(-2, 0)),
        "aqi_rolling_24h": F.avg(score).over(rows.rowsBetween(-23, 0)),
        "aqi_change_rate": F.coalesce(score - F.lag(score).over(rows), F.lit(0.0)),
    })


def origins_and_targets(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Every hourly row with its part, its calendar and the lag features known right after it."""
    rows = known_at_origin(temporal_split(hourly.select(KEY, TIME, "aqi_score")))
    return with_calendar(rows, stations)


def lead_time_examples(rows: DataFrame, horizon: int = MAX_HORIZON) -> DataFrame:
    """Pair every row with each row of its station up to ``horizon`` hours before it.

    Each target gathers its at most ``horizon`` origins from a window, so the
    rows are shuffled once by station and the pairs exist only while an
    aggregate reads them.  ``target`` is the score to predict; ``use`` is
    'train' where the target is a training row, 'test' where the origin is a
    holdout row, and pairs across the split are left out.
    """
    hour = F.unix_seconds(TIME) / 3600
    near = Window.partitionBy(KEY).orderBy("hour_number").rangeBetween(-horizon, -1)
    rows = rows.withColumn("hour_number", hour.cast("long"))
    origin = F.struct("hour_number", "part", *LAGS)
    pairs = rows.select(KEY, TIME, *CALENDAR, "part", "hour_number", F.col("aqi_score").alias("target"),
                        F.collect_list(origin).over(near).alias("origins"))
    pairs = pairs.withColumn("origin", F.explode("origins"))
    use = F.when(F.col("part") == "train", "train").when(F.col("origin.part") == "test", "test")
    return pairs.select(KEY, TIME, *CALENDAR, *[F.col(f"origin.{c}").alias(c) for c in LAGS],
                        (F.col("hour_number") - F.col("origin.hour_number")).cast("int").alias(HORIZON),
                        "target", use.alias("use")).where(F.col("use").isNotNull())
