"""Daily figures and drift against plain computations."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_DOWN, Decimal
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from smogcast.functions.scale import BREAKPOINTS, MOLAR_VOLUME, MOLECULAR_WEIGHT
from smogcast.jobs import featureset, readings
from smogcast.jobs.common import hourly, tables
from smogcast.operators.hourly import hourly_series
from smogcast.plans.features import with_zone


def _local_days(frame: pd.DataFrame) -> pd.Series:
    return pd.Series([t.tz_localize("UTC").astimezone(ZoneInfo(z)).date() for t, z in zip(frame.event_time, frame.tz)], index=frame.index)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_revisions_equal_two_plain_summaries(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = tables(spark, base)
    sides = []
    for air in (t.air_history.where("unix_micros(ingested_at) - unix_micros(event_time) <= 86400000000"), t.air_history):
        rows = with_zone(hourly_series(air), t.stations).select("station_id", "event_time", "aqi_score", "tz").toPandas()
        rows["day"] = _local_days(rows)
        sides.append(rows.groupby(["station_id", "day"]).aqi_score.agg(["count", "mean", "max"]))
    both = sides[1].join(sides[0], lsuffix="_final", rsuffix="_first")
    changed = both[(both.count_final != both.count_first) | (both.mean_final != both.mean_first) | (both.max_final != both.max_first)]
    found = readings.daily_revisions(spark, base).toPandas().set_index(["station_id", "local_date"]).sort_index()
    assert len(found) > 5 and list(found.index) == list(changed.sort_index().index)
    changed = changed.sort_index()
    assert found.first_hours.tolist() == changed.count_first.fillna(0).tolist() and found.final_hours.tolist() == changed.count_final.tolist()
    assert np.allclose(found.first_mean_aqi, changed.mean_first, equal_nan=True) and np.allclose(found.final_max_aqi, changed.max_final)
    assert (found.first_category.isna() == (found.first_hours == 0)).all()


def _plain_index(pollutant: str, value: float) -> float | None:
    if value > BREAKPOINTS[pollutant][-1][1]:
        return BREAKPOINTS[pollutant][-1][3]
    return next((float(round((ih - il) / (ch - cl) * (value - cl) + il)) for cl, ch, il, ih in BREAKPOINTS[pollutant] if cl <= value <= ch), None)


def test_official_index_equals_a_plain_loop(spark, small_dir):
    t = tables(spark, small_dir)
    rows = with_zone(hourly(t), t.stations).toPandas()
    rows["day"] = _local_days(rows)
    wanted = {}
    for station, own in rows.groupby("station_id"):
        values = {}
        for p in BREAKPOINTS:
            factor = 1.0 if p.startswith("pm") else MOLAR_VOLUME / MOLECULAR_WEIGHT[p] / (1000 if p in ("o3", "co") else 1)
            values[p] = {at: v * factor for at, v in zip(own.event_time, own[p]) if v >= 0}
        for day, hours in own.groupby("day").event_time:
            found = {}
            for p, known in values.items():
                day_values = [known[h] for h in hours if h in known]
                if p.startswith("pm"):
                    result = np.mean(day_values) if len(day_values) >= 18 else None
                elif p in ("no2", "so2"):
                    result = max(day_values, default=None)
                else:
                    spans = [[known[h + timedelta(hours=k)] for k in range(8) if h + timedelta(hours=k) in known] for h in hours if h in known]
                    result = max((np.mean(s) for s in spans if len(s) >= 6), default=None)
                if result is not None:
                    digits = {"pm2_5": "0.1", "co": "0.1", "o3": "0.001"}.get(p, "1")
                    found[p] = _plain_index(p, float(Decimal(f"{result:.6f}").quantize(Decimal(digits), ROUND_DOWN)))
            found = {p: s for p, s in found.items() if s is not None}
            if found:
                main = max(found, key=found.get)  # the first of equals, in the order of the bands' table
                wanted[station, day] = (found[main], next(p for p in ("pm2_5", "pm10", "o3", "co", "no2", "so2") if found.get(p) == found[main]))
    found = {(r.station_id, r.local_date): (r.daily_aqi, r.main_pollutant) for r in readings.regulatory_daily_aqi(spark, small_dir).collect()}
    assert found == wanted and len(found) > 100


def test_drift_equals_numpy(spark, small_dir):
    found = {(r.station_id, r.feature): r for r in featureset.feature_drift(spark, small_dir).where(F.col("feature").isin("aqi_score", "pm2_5", "temp", "is_weekend")).collect()}
    feats = featureset.feature_table(spark, small_dir).orderBy("station_id", "event_time").toPandas()
    checked = 0
    for station, own in feats.groupby("station_id"):
        cut = min(max(1, math.floor(len(own) * 0.8)), len(own) - 1)
        for feature in ("aqi_score", "pm2_5", "temp", "is_weekend"):
            if not cut:
                assert (station, feature) not in found
                continue
            train, test = own[feature].to_numpy(dtype=float)[:cut], own[feature].to_numpy(dtype=float)[cut:]
            known = np.sort(train[~np.isnan(train)])
            cuts = np.unique([known[-(-k * len(known) // 10) - 1] for k in range(1, 10)]) if len(known) else np.array([])
            bins = defaultdict(lambda: [0, 0])
            for side, values in enumerate((train, test)):
                for v in values:
                    bins[None if np.isnan(v) else int((cuts < v).sum())][side] += 1
            psi = sum((t - s) * math.log(t / s) for s, t in ((max(a / len(train), 1e-4), max(b / len(test), 1e-4)) for a, b in bins.values()))
            row = found[station, feature]
            assert row.psi == pytest.approx(psi, abs=1e-9) and row.train_missing == pytest.approx(np.isnan(train).mean()) and row.test_missing == pytest.approx(np.isnan(test).mean())
            assert row.train_mean == (pytest.approx(np.nanmean(train)) if len(known) else None)
            checked += 1
    assert checked > 20
