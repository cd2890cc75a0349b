"""Profile jobs checked against brute-force computations on collected small results."""

from __future__ import annotations

import json
import math
from collections import defaultdict

from smogcast.jobs import forecasts, readings


def test_approx_quantiles_stay_within_one_percent_rank(spark, small_dir):
    scores = defaultdict(list)
    for r in readings.hourly_dedupe(spark, small_dir).select("station_id", "aqi_score").collect():
        scores[r.station_id].append(r.aqi_score)
    for row in readings.score_quantiles_approx(spark, small_dir).collect():
        v = sorted(scores[row.station_id])
        n = len(v)
        assert row.n == n
        for p, got in zip([0.10, 0.25, 0.50, 0.75, 0.90], [row.p10, row.p25, row.p50, row.p75, row.p90]):
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert got in v and v[lo - 1] <= got <= v[hi - 1]


def test_json_records_hold_every_column_and_nulls(spark, small_dir):
    rows = forecasts.json_records(spark, small_dir).limit(200).collect()
    keys = {"prediction_id", "station_id", "event_time", "forecast_horizon", "created_at", "predicted_aqi_score",
            "predicted_aqi_level", "aqi_category", "alert_level", "event_time_local", "event_timezone"}
    for r in rows:
        rec = json.loads(r.record)
        assert set(rec) == keys and rec["prediction_id"] == r.prediction_id
        assert rec["event_time"].endswith("Z") and len(rec["event_time"]) == 20
        assert rec["event_time_local"][-5] in "+-"


def test_station_daily_aqi_matches_python(spark, small_dir):
    hourly = readings.hourly_dedupe(spark, small_dir).select("station_id", "aqi_score").collect()
    per_station = defaultdict(list)
    for r in hourly:
        per_station[r.station_id].append(r.aqi_score)
    daily = readings.station_daily_aqi(spark, small_dir).collect()
    for sid, values in per_station.items():
        mine = [d for d in daily if d.station_id == sid]
        assert sum(d.hours for d in mine) == len(values)
        assert max(d.max_aqi for d in mine) == max(values)
