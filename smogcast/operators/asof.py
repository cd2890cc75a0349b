"""Nearest-in-time as-of join within a tolerance.

Both sides are unioned into one time-ordered stream per series and span of
time.  The last right row at or before each left row comes from a running frame
in ascending order and the first one at or after it from a running frame in
descending order; both frames are O(n).  The right row travels as one struct,
so its fields are never mixed with another row's.

A long series is spread over many tasks, one span each.  A right row within the
tolerance of a span's edge is also put into the next span, so no match is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SPAN_SECONDS = 30 * 24 * 3600


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    right_cols: list[str],
    tolerance_seconds: int,
    right_time_name: str = "matched_time",
    span_seconds: int = SPAN_SECONDS,
) -> DataFrame:
    """Attach to every left row the right row of the same key nearest in time.

    A right row matches when ``|t_right - t_left| <= tolerance``; equal
    distances pick the earlier right row.  Unmatched left rows get NULLs.
    Every left row appears exactly once.  ``right`` must hold one row per
    ``(key, time)``.  Rows of one key meet in a task only within ``span_seconds``.
    """
    span_seconds = max(span_seconds, 2 * tolerance_seconds)
    seconds = F.unix_seconds(F.col(time))
    spans = F.array_distinct(F.array(*[F.floor((seconds + shift) / span_seconds) for shift in (-tolerance_seconds - 1, tolerance_seconds + 1)]))
    tol = F.lit(int(tolerance_seconds) * 1_000_000)
    payload = F.struct(F.col(time).alias(right_time_name), *[F.col(c) for c in right_cols])
    r = right.select(key, time, F.explode(spans).alias("__span"), F.lit(0).alias("__side"), payload.alias("__r"))
    lcols = [c for c in left.columns if c not in (key, time)]
    l = left.select(key, time, *lcols, F.floor(seconds / span_seconds).alias("__span"), F.lit(1).alias("__side"), F.lit(None).cast(r.schema["__r"].dataType).alias("__r"))
    u = l.unionByName(r, allowMissingColumns=True)
    up = Window.partitionBy(key, "__span").orderBy(F.col(time).asc(), F.col("__side").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(key, "__span").orderBy(F.col(time).desc(), F.col("__side").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    u = u.withColumn("__prev", F.last("__r", ignorenulls=True).over(up))
    u = u.withColumn("__next", F.last("__r", ignorenulls=True).over(down))
    u = u.where(F.col("__side") == 1)
    t = F.unix_micros(F.col(time))
    d_prev = t - F.unix_micros(F.col(f"__prev.{right_time_name}"))
    d_next = F.unix_micros(F.col(f"__next.{right_time_name}")) - t
    prev_ok = F.coalesce(d_prev <= tol, F.lit(False))
    next_ok = F.coalesce(d_next <= tol, F.lit(False))
    chosen = (
        F.when(prev_ok & (~next_ok | (d_prev <= d_next)), F.col("__prev"))
        .when(next_ok, F.col("__next"))
    )
    out = u.withColumn("__m", chosen)
    return out.select(key, time, *lcols, *[F.col(f"__m.{c}").alias(c) for c in [right_time_name, *right_cols]])
