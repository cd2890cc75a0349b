"""Helpers comparing a Spark result with rows from another engine."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pandas as pd

TABLES = ["stations", "air_history", "weather_obs", "provider_payloads", "forecast_log", "alert_log",
          "latest_status", "model_registry"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime) and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when both lists hold the same rows (any order, floats within tolerance), else a message."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(([_norm(v) for v in r] for r in left), key=_key)
    b = sorted(([_norm(v) for v in r] for r in right), key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"row differs: {x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"row differs: {x} vs {y}"
            elif u != v:
                return f"row differs: {x} vs {y}"
    return None


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
