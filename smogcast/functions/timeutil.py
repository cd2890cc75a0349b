"""Time-zone validation, local calendar parts and display times as column expressions."""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "UTC"
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Names in the IANA database that are not real places.
_NOT_ZONES = {"Factory", "localtime", "posixrules", "posix", "right"}


# Zones that Java knows by another name only.
_JAVA_NAMES = {"ROC": "Asia/Taipei"}


@lru_cache(maxsize=1)
def iana_zones() -> tuple[str, ...]:
    """Zone names of the IANA time-zone database available to this Python."""
    return tuple(sorted(z for z in zoneinfo.available_timezones() if z not in _NOT_ZONES))


def valid_zone(tz: Column | str) -> Column:
    """The zone when it is exactly an IANA name (case and blanks matter), else UTC."""
    tz = F.col(tz) if isinstance(tz, str) else tz
    return F.when(tz.isin(list(iana_zones())), tz).otherwise(F.lit(DEFAULT_ZONE))


def local_time(ts: Column | str, tz: Column | str) -> Column:
    """Local wall-clock time of a UTC instant, for a session pinned to UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    tz = F.col(tz) if isinstance(tz, str) else tz
    for name, known in _JAVA_NAMES.items():
        tz = F.when(tz == name, F.lit(known)).otherwise(tz)
    return F.from_utc_timestamp(ts, tz)


def calendar_columns(ts: Column | str, tz: Column | str) -> dict[str, Column]:
    local = local_time(ts, tz)
    weekday = F.weekday(local)
    return {
        "hour": F.hour(local).cast("int"),
        "day": F.dayofmonth(local).cast("int"),
        "month": F.month(local).cast("int"),
        "weekday": weekday.cast("int"),
        "is_weekend": F.when(weekday >= 5, F.lit(1)).otherwise(F.lit(0)),
    }


def utc_offset_text(ts: Column | str, tz: Column | str) -> Column:
    """UTC offset as +HHMM (no colon) of a zone at an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    off = F.unix_seconds(local_time(ts, tz)) - F.unix_seconds(ts)
    a = F.abs(off)
    sign = F.when(off < 0, F.lit("-")).otherwise(F.lit("+"))
    hh = F.lpad((a / 3600).cast("long").cast("string"), 2, "0")
    mm = F.lpad(((a % 3600) / 60).cast("long").cast("string"), 2, "0")
    return F.concat(sign, hh, mm)


def display_time(ts: Column | str, tz: Column | str) -> Column:
    """Local time text such as 2026-05-31T01:00:00+0500."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.date_format(local_time(ts, tz), "yyyy-MM-dd'T'HH:mm:ss"), utc_offset_text(ts, tz))


def utc_text(ts: Column | str) -> Column:
    """UTC instant as yyyy-MM-ddTHH:mm:ssZ."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def floor_hour(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", ts)


def day_name(weekday: Column) -> Column:
    """English day name of a weekday number (Monday 0)."""
    expr = None
    for i, d in enumerate(DAY_NAMES):
        expr = F.when(weekday == i, F.lit(d)) if expr is None else expr.when(weekday == i, F.lit(d))
    return expr
