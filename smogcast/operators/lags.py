"""Lag, rolling-mean and change features over rows of a series (gaps are not filled)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lag_features(df: DataFrame, key: str, time: str, score: str = "aqi_score") -> DataFrame:
    """Add aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h and aqi_change_rate.

    The lag is the previous row's score, or the row's own when that is
    missing.  Rolling means average the non-null scores of the previous 3 and
    24 rows, excluding the current row, and fall back to the lag.  The change
    is the score minus the lag, else 0.
    """
    w = Window.partitionBy(key).orderBy(F.col(time))
    s = F.col(score)
    lag1 = F.coalesce(F.lag(s).over(w), s)
    out = df.withColumn("aqi_lag_1h", lag1)
    return out.withColumns({
        "aqi_rolling_3h": F.coalesce(F.avg(s).over(w.rowsBetween(-3, -1)), F.col("aqi_lag_1h")),
        "aqi_rolling_24h": F.coalesce(F.avg(s).over(w.rowsBetween(-24, -1)), F.col("aqi_lag_1h")),
        "aqi_change_rate": F.coalesce(s - F.col("aqi_lag_1h"), F.lit(0.0)),
    })
