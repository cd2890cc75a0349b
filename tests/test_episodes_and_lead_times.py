"""Episodes of unhealthy air and lead-time training against plain Python and NumPy."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from smogcast.jobs import forecasts, models, readings
from smogcast.sources.tables import schema_of


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_episodes_equal_a_plain_loop(spark, request, folder):
    base = request.getfixturevalue(folder)
    hours = {(r.station_id, r.event_time): r for r in readings.hourly_dedupe(spark, base).collect() if r.aqi_score >= 101}
    alerts = forecasts.alert_rows(spark, base).collect()
    wanted, hour = [], timedelta(hours=1)
    for station, start in sorted(hours):
        if (station, start - hour) in hours:
            continue
        run = [hours[station, start]]
        while (station, run[-1].event_time + hour) in hours:
            run.append(hours[station, run[-1].event_time + hour])
        peak = max(run, key=lambda r: (r.aqi_score, -r.event_time.timestamp()))
        made = [a.created_at for a in alerts if a.station_id == station and start <= a.event_time < run[-1].event_time + hour and a.created_at < start]
        first = min(made, default=None)
        wanted.append((station, start, run[-1].event_time, len(run), peak.aqi_score, peak.event_time, peak.primary_pollutant, first, first and (start - first) / hour))
    found = sorted(tuple(r) for r in forecasts.pollution_episodes(spark, base).collect())
    assert [r[:-1] for r in found] == [r[:-1] for r in wanted] and len(found) > 10
    assert all((a[-1] is None) == (b[-1] is None) and (b[-1] is None or math.isclose(a[-1], b[-1])) for a, b in zip(found, wanted))


def _history(spark, folder: str, scores: dict[int, list[float]], zone: str = "UTC") -> None:
    """Made-up stations whose pm2_5 drives the score; a missing value is a missing hour."""
    start = datetime(2026, 3, 1)
    air = [{"station_id": s, "event_time": start + timedelta(hours=k), "ingested_at": start + timedelta(hours=k), "pm2_5": v}
           for s, values in scores.items() for k, v in enumerate(values) if v is not None]
    columns = [f.name for f in schema_of("air_history").fields]
    rows = [tuple(row.get(c) for c in columns) for row in air]
    spark.createDataFrame(rows, schema_of("air_history")).write.parquet(f"{folder}/air_history.parquet")
    stations = [(s, "c", "n", 0.0, 0.0, zone, None, None) for s in scores]
    spark.createDataFrame(stations, schema_of("stations")).write.parquet(f"{folder}/stations.parquet")


def test_roundtrip_registers_the_model_that_it_reloads(spark, tmp_path):
    _history(spark, str(tmp_path), {7: [20.0 + k % 9 for k in range(60)]})
    assert models.model_roundtrip(spark, str(tmp_path), out_dir=f"{tmp_path}/out").count() == 0
    saved = spark.read.parquet(f"{tmp_path}/out/model_registry").first()
    assert saved.feature_columns == [c.feature for c in saved.coefficients] and "pm2_5" in saved.feature_columns


def test_lead_time_training_equals_numpy(spark, tmp_path):
    draw = np.random.default_rng(2)
    values = [round(float(v), 1) for v in 30 + 20 * np.sin(np.arange(200) / 4) + draw.normal(size=200)]
    values[50] = values[51] = values[120] = None
    _history(spark, str(tmp_path), {7: values})
    found = {r.forecast_horizon: r for r in models.train_by_lead_time(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()}
    rows = readings.hourly_dedupe(spark, str(tmp_path)).orderBy("event_time").toPandas()
    score, times = rows.aqi_score.to_numpy(), rows.event_time
    cut = min(max(1, math.floor(len(rows) * 0.8)), len(rows) - 1)
    examples = []
    for o in range(len(rows)):
        seed = score[max(0, o - 23) : o + 1]
        lags = [seed[-1], seed[-3:].mean(), seed.mean(), seed[-1] - seed[-2] if len(seed) > 1 else 0.0]
        for t in range(o + 1, len(rows)):
            k = (times[t] - times[o]) / pd.Timedelta(hours=1)
            if k <= 72 and (t < cut or o >= cut):
                when = times[t]
                examples.append([t < cut, when.hour, when.day, when.month, when.weekday(), when.weekday() >= 5, *lags, k, score[t]])
    data = np.array(examples, dtype=float)
    train, test = data[data[:, 0] == 1, 1:], data[data[:, 0] == 0, 1:]
    mean, scale = train[:, :-1].mean(axis=0), train[:, :-1].std(axis=0)
    scale[scale == 0] = 1
    x, y = (train[:, :-1] - mean) / scale, train[:, -1]
    weights = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ (y - y.mean()))
    predicted = np.clip((test[:, :-1] - mean) / scale @ weights + y.mean(), 0, 500)
    assert set(found) == set(test[:, -2].astype(int))
    for k, row in found.items():
        own = test[:, -2] == k
        error, still = test[own, -1] - predicted[own], test[own, -1] - test[own, 5]
        assert row.n == own.sum()
        assert row.rmse == pytest.approx(np.sqrt((error**2).mean()), rel=1e-6) and row.mae == pytest.approx(np.abs(error).mean(), rel=1e-6)
        assert row.persistence_rmse == pytest.approx(np.sqrt((still**2).mean()))
    saved = spark.read.parquet(f"{tmp_path}/out/model_registry").first()
    assert len(saved.coefficients) == len(saved.feature_columns) == 10


def test_daily_figures_accept_every_listed_zone(spark, tmp_path):
    _history(spark, str(tmp_path), {1: [10.0] * 20}, zone="ROC")  # a zone that Java knows by another name only
    assert [r.hours for r in readings.station_daily_aqi(spark, str(tmp_path)).orderBy("local_date").collect()] == [16, 4]
    made = datetime(2026, 3, 1)
    log = [(k, 1, 1, made + timedelta(hours=k), k + 1, 50.0 + k, 1, "ridge", made) for k in range(20)]
    spark.createDataFrame(log, schema_of("forecast_log")).write.parquet(f"{tmp_path}/forecast_log.parquet")
    assert [r.max_aqi for r in forecasts.daily_summary(spark, str(tmp_path)).orderBy("local_date").collect()] == [65, 69]


def test_only_known_model_types_are_loadable(spark, tmp_path):
    kinds = ["sklearn", "tensorflow_keras", "spark_ml", "SKLEARN", None]
    rows = [(k, "m", k, None, None, "ridge", kind, ["hour"], {}, None, None, None) for k, kind in enumerate(kinds)]
    registry = spark.createDataFrame(rows, schema_of("model_registry"))
    from smogcast.plans.registry import load_check

    assert [r.loadable for r in load_check(registry).orderBy("run_id").collect()] == [True, True, False, False, False]
