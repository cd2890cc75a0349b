"""Operator tests on small inputs built here, with hand-computed expectations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from smogcast.functions import scale
from smogcast.functions.timeutil import calendar_columns, display_time, valid_zone
from smogcast.operators.asof import asof_nearest
from smogcast.operators.hourly import hourly_series
from smogcast.operators.lags import lag_features
from smogcast.operators.predictions import regression_metrics
from smogcast.operators.quality import continuity, gap_hours
from smogcast.plans import forecast as fc
from smogcast.plans.registry import LinearModel, choose_version
from smogcast.plans.training import fit_ridge, temporal_split
from smogcast.sources import payloads as pl
from smogcast.sources.tables import schema_of

T0 = datetime(2026, 1, 1)


def air_rows(spark, rows):
    """Stored readings from (station, time, ingested, {pollutant: value}, level) tuples."""
    data = []
    for station, t, ing, comps, level in rows:
        rec = {f.name: None for f in schema_of("air_history").fields}
        rec.update(station_id=station, event_time=t, ingested_at=ing, ow_aqi=level, unix_ts=int(t.timestamp()))
        rec.update(comps)
        data.append(rec)
    return spark.createDataFrame(data, schema_of("air_history"))


def test_levels_and_alerts_at_band_edges(spark):
    scores = [50, 51, 100, 100.5, 101, 150, 151, 200, 201, 300, 301, 500, None, float("nan"), -3]
    df = spark.createDataFrame([(float(s) if s is not None else None,) for s in scores], "s double")
    out = df.select(scale.score_level("s").alias("l"), scale.alert_level("s").alias("a"),
                    scale.score_category("s").alias("c")).collect()
    assert [r.l for r in out] == [1, 2, 2, 3, 3, 3, 4, 4, 5, 5, 6, 6, None, None, 1]
    assert [r.a for r in out][:11] == ["normal", "normal", "normal", "normal", "sensitive_groups", "sensitive_groups",
                                       "unhealthy", "unhealthy", "very_unhealthy", "very_unhealthy", "hazardous"]
    assert out[12].a is None and out[12].c is None and out[13].c is None
    assert out[10].c == "Hazardous"


def test_component_score_rounds_half_to_even(spark):
    df = spark.createDataFrame([(v,) for v in [43.09, 42.63, 42.53, 41.81]], "pm2_5 double")
    got = [r[0] for r in df.select(scale.component_score([scale.sub_index("pm2_5", "pm2_5")])).collect()]
    assert got == [120.0, 119.0, 118.0, 117.0]


def test_gaps_and_out_of_band_values_fall_back_to_provider_level(spark):
    base = {p: None for p in ["co", "no", "no2", "o3", "so2", "pm10", "nh3"]}
    rows = [dict(base, pm2_5=v, ow_aqi=4) for v in (9.05, 400.0, -1.0)]
    rows.append(dict(base, pm2_5=0.0, pm10=0.0, ow_aqi=7))
    rows.append(dict(base, pm2_5=None, ow_aqi=None))
    df = spark.createDataFrame(rows, "co double, no double, no2 double, o3 double, so2 double, pm10 double, "
                                     "nh3 double, pm2_5 double, ow_aqi int")
    out = scale.score_readings(df).select("aqi_score", "primary_pollutant").collect()
    assert [(r.aqi_score, r.primary_pollutant) for r in out] == [
        (175.0, "unknown"), (175.0, "unknown"), (175.0, "unknown"), (0.0, "pm2_5"), (0.0, "unknown")]


def test_payload_item_scores_168(spark):
    # A made-up provider response with one item.
    body = ('{"coord":{"lon":67.0,"lat":24.8},"list":[{"dt":1700000000,"main":{"aqi":4},"components":'
            '{"co":1200,"no":1,"no2":40,"o3":70,"so2":12,"pm2_5":80,"pm10":140,"nh3":5}}]}')
    payloads = spark.createDataFrame(
        [(1, 7, "air_pollution", T0, T0, 200, body)], schema_of("provider_payloads"))
    stations = spark.createDataFrame([(7, "Town", "Centre", 1.0, 2.0, "UTC", None, None)], schema_of("stations"))
    row = pl.parse_pollution(payloads, stations).first()
    assert row.aqi_score == 168.0 and row.primary_pollutant == "pm2_5" and row.unix_ts == 1700000000
    assert row.event_time == datetime(2023, 11, 14, 22, 13, 20) and row.city == "Town"


def test_payload_validation_reasons_and_text_numbers(spark):
    # Made-up landed responses covering each validation outcome.
    cases = [(1, 500, '{"cod":500}'), (2, 200, None), (3, 200, "   "), (4, 200, '{"list":[{"dt":'),
             (5, 200, '[{"list":[]}]'), (6, 200, "{}"),
             (7, 200, '{"list":[{"dt":"1700000000","components":{"co":" 12.5 ","no":"NaN","o3":true,'
                      '"pm2_5":{"a":1},"so2":null,"pm10":3}}]}')]
    payloads = spark.createDataFrame([(i, 1, "air_pollution", T0, T0, s, b) for i, s, b in cases],
                                     schema_of("provider_payloads"))
    reasons = {r.fetch_id: r.reason for r in pl.validate(payloads).collect()}
    assert reasons == {1: "status", 2: "empty", 3: "empty", 4: "malformed", 5: "not_object", 6: None, 7: None}
    leaves = {r.pollutant: (r.value, r.was_text) for r in pl.coerce_components(payloads).collect()}
    assert leaves == {"co": (12.5, True), "no": (None, True), "o3": (None, False), "pm2_5": (None, False),
                      "so2": (None, False), "pm10": (3.0, False)}


def test_calendar_and_display_time_in_station_zone(spark):
    t = datetime(2026, 5, 30, 20, 0)
    zones = ["Asia/Karachi", "Australia/Adelaide", "Pacific/Chatham", "PKT", "GMT+5:00", " Asia/Karachi", None]
    df = spark.createDataFrame([(t, z) for z in zones], "t timestamp, tz string").withColumn("z", valid_zone("tz"))
    out = df.select(*calendar_columns("t", "z").values(), display_time("t", "z").alias("s"), "z").collect()
    assert tuple(out[0][:5]) == (1, 31, 5, 6, 1)
    assert out[0].s == "2026-05-31T01:00:00+0500"
    assert out[1].s == "2026-05-31T05:30:00+0930"
    assert out[2].s.endswith("+1245")
    assert [r.z for r in out[3:]] == ["UTC", "UTC", "UTC", "UTC"]
    assert out[3].s == "2026-05-30T20:00:00+0000"


def test_hourly_dedupe_and_continuity(spark):
    air = air_rows(spark, [
        (1, T0 + timedelta(minutes=15), T0 + timedelta(hours=1), {"pm2_5": 10.0}, 2),
        (1, T0 + timedelta(minutes=45), T0 + timedelta(hours=2), {"pm2_5": 20.0}, 2),
        (1, T0 + timedelta(hours=2), T0 + timedelta(hours=3), {"pm2_5": 30.0}, 2),
    ])
    h = hourly_series(air).orderBy("event_time").collect()
    assert [(r.event_time, r.pm2_5) for r in h] == [(T0, 20.0), (T0 + timedelta(hours=2), 30.0)]
    c = continuity(hourly_series(air), "2026-01-01 00:00:00", "2026-01-01 02:00:00").first()
    assert (c.expected_hours, c.observed_hours, c.missing_hours) == (3, 2, 1)
    gaps = gap_hours(hourly_series(air)).collect()
    assert [r.event_time for r in gaps] == [T0 + timedelta(hours=1)]


def test_lag_rolling_and_change_count_rows(spark):
    scores = [10.0, 20.0, None, 40.0, 50.0]
    df = spark.createDataFrame([(1, T0 + timedelta(hours=3 * i), s) for i, s in enumerate(scores)],
                               "station_id long, event_time timestamp, aqi_score double")
    out = lag_features(df, "station_id", "event_time").orderBy("event_time").collect()
    assert [r.aqi_lag_1h for r in out] == [10, 10, 20, 40, 40]
    assert [r.aqi_rolling_3h for r in out] == [10, 10, 15, 15, 30]
    assert [r.aqi_change_rate for r in out] == [0, 10, 0, 0, 10]


def test_asof_nearest_example_and_ties(spark):
    left = spark.createDataFrame([(1, T0 + timedelta(minutes=m)) for m in (60, 110, 210, 211)],
                                 "k long, t timestamp")
    right = spark.createDataFrame([(1, T0, 1.0), (1, T0 + timedelta(minutes=120), 2.0)], "k long, t timestamp, v double")
    out = asof_nearest(left, right, "k", "t", ["v"], 90 * 60).orderBy("t").collect()
    assert [r.v for r in out] == [1.0, 2.0, 2.0, None]
    # Equal distance picks the earlier right row.
    tie = asof_nearest(left.where("t = timestamp'2026-01-01 01:00:00'"),
                       right.union(spark.createDataFrame([(1, T0 + timedelta(minutes=120), 3.0)], right.schema))
                       .where("v != 2.0"), "k", "t", ["v"], 90 * 60).first()
    assert tie.v == 1.0


def test_asof_nearest_matches_pandas_on_random_series(spark):
    rng = random.Random(7)
    left, right = [], []
    for k in range(5):
        lt = sorted({rng.randrange(0, 60 * 24 * 3) for _ in range(200)})
        rt = sorted({rng.randrange(0, 60 * 24 * 3) for _ in range(60)})
        left += [(k, T0 + timedelta(minutes=m)) for m in lt]
        right += [(k, T0 + timedelta(minutes=m), float(rng.randrange(100)) if rng.random() > 0.1 else None)
                  for m in rt]
    ldf = spark.createDataFrame(left, "k long, t timestamp")
    rdf = spark.createDataFrame(right, "k long, t timestamp, v double")
    got = {(r.k, r.t): r.matched_time for r in asof_nearest(ldf, rdf, "k", "t", ["v"], 90 * 60).collect()}
    lp = pd.DataFrame(left, columns=["k", "t"]).sort_values("t")
    rp = pd.DataFrame(right, columns=["k", "t", "v"]).sort_values("t")
    rp["rt"] = rp["t"]
    back = pd.merge_asof(lp, rp, on="t", by="k", direction="backward", tolerance=pd.Timedelta("90min"))
    fwd = pd.merge_asof(lp, rp, on="t", by="k", direction="forward", tolerance=pd.Timedelta("90min"))
    for (_, b), (_, f) in zip(back.iterrows(), fwd.iterrows()):
        db = (b.t - b.rt) if pd.notna(b.rt) else None
        df_ = (f.rt - f.t) if pd.notna(f.rt) else None
        want = b.rt if db is not None and (df_ is None or db <= df_) else (f.rt if df_ is not None else None)
        have = got[(b.k, b.t.to_pydatetime())]
        assert (pd.isna(want) and have is None) or have == want.to_pydatetime()


def test_recursive_forecast_feeds_predictions_back(spark):
    future = spark.createDataFrame([(1, T0 + timedelta(hours=k), k) for k in (1, 2, 3)],
                                   "station_id long, event_time timestamp, forecast_horizon int")
    seed = spark.createDataFrame([(1, [90.0, 100.0])], "station_id long, seed array<double>")
    model = LinearModel(10.0, {"aqi_lag_1h": 0.5, "aqi_change_rate": 0.5})
    out = fc.recursive_forecast(future, seed, model).orderBy("forecast_horizon").collect()
    assert [r.predicted_aqi_score for r in out] == [65.0, 25.0, 2.5]
    # Without history the seed is [100]; a shorter horizon is a prefix.
    no_seed = spark.createDataFrame([], "station_id long, seed array<double>")
    short = fc.recursive_forecast(future.where("forecast_horizon <= 2"), no_seed, model).orderBy(
        "forecast_horizon").collect()
    longer = fc.recursive_forecast(future, no_seed, model).orderBy("forecast_horizon").collect()
    assert [r.predicted_aqi_score for r in short] == [r.predicted_aqi_score for r in longer][:2]
    assert short[0].predicted_aqi_score == 60.0


def test_recursive_forecast_matches_a_python_loop(spark):
    rng = random.Random(3)
    weights = {"aqi_lag_1h": 0.7, "aqi_rolling_3h": 0.2, "aqi_rolling_24h": -0.1, "aqi_change_rate": 0.3,
               "forecast_horizon": 0.05, "pm2_5": 0.4}
    model = LinearModel(5.0, weights)
    rows, seeds = [], []
    for s in range(4):
        hist = [float(rng.randrange(20, 200)) for _ in range(rng.randrange(1, 30))][-24:]
        seeds.append((s, hist))
        for k in range(1, 40):
            rows.append((s, T0 + timedelta(hours=k), k, rng.choice([None, float(rng.randrange(0, 90))])))
    future = spark.createDataFrame(rows, "station_id long, event_time timestamp, forecast_horizon int, pm2_5 double")
    seed = spark.createDataFrame(seeds, "station_id long, seed array<double>")
    got = {(r.station_id, r.forecast_horizon): r.predicted_aqi_score
           for r in fc.recursive_forecast(future, seed, model).collect()}
    for s, hist in seeds:
        v = list(hist)
        for (st, _, k, pm) in [r for r in rows if r[0] == s]:
            last3, last24 = v[-3:], v[-24:]
            p = (5.0 + 0.7 * v[-1] + 0.2 * sum(last3) / len(last3) - 0.1 * sum(last24) / len(last24)
                 + 0.3 * ((v[-1] - v[-2]) if len(v) > 1 else 0.0) + 0.05 * k + 0.4 * (pm or 0.0))
            p = min(max(p, 0.0), 500.0)
            v.append(p)
            assert got[(s, k)] == pytest.approx(p, rel=1e-12, abs=1e-9)


def test_forecasts_of_several_models_equal_single_ones(spark, monkeypatch):
    monkeypatch.setattr(fc, "FOLDED_SCORES", 600)  # batches are cut into parts of two stations
    rng = random.Random(5)
    future = spark.createDataFrame(
        [(s, T0 + timedelta(hours=k), k, rng.choice([None, float("nan"), rng.uniform(0, 90)])) for s in range(7) for k in range(1, 10 * s + 2)],
        "station_id long, event_time timestamp, forecast_horizon int, pm2_5 double")
    seed = spark.createDataFrame([(s, [rng.uniform(20, 200) for _ in range(n)]) for s, n in enumerate([1, 2, 3, 24, 0, 30])], "station_id long, seed array<double>")
    models = [
        LinearModel(5.0, {"aqi_lag_1h": 0.7, "aqi_rolling_3h": 0.2, "aqi_rolling_24h": -0.1, "aqi_change_rate": 0.3, "forecast_horizon": 0.05, "pm2_5": 0.4}),
        LinearModel(-3.0, {"aqi_lag_1h": 1.1, "pm2_5": -0.2}),
        LinearModel(float("nan"), {"aqi_lag_1h": 1.0}),
    ]
    key = ["station_id", "event_time", "forecast_horizon"]
    found = {tuple(r[c] for c in key): r.predicted_aqi_scores for r in fc.recursive_forecasts(future, seed, models).collect()}
    assert len(found) == future.count()
    for at, model in enumerate(models):
        for r in fc.recursive_forecast(future, seed, model).collect():
            assert found[tuple(r[c] for c in key)][at] == pytest.approx(r.predicted_aqi_score, rel=1e-12, abs=1e-9)


def test_temporal_split_sizes(spark):
    df = spark.createDataFrame([(1, T0 + timedelta(hours=i)) for i in range(717)] + [(2, T0)],
                               "station_id long, event_time timestamp")
    parts = {(r.station_id, r.part): r["count"] for r in temporal_split(df).groupBy("station_id", "part").count().collect()}
    assert parts == {(1, "train"): 573, (1, "test"): 144, (2, "test"): 1}


def test_version_choice(spark):
    reg = spark.createDataFrame(
        [("m", 10, None, None), ("m", 4, "APPROVED", None), ("m", 9, "failed", None), ("m", 5, "prod ", None)],
        "name string, version int, status string, stage string")
    assert choose_version(reg).first().version == 4
    pinned = choose_version(reg, pinned=9).first()
    assert (pinned.version, pinned.reason) == (9, "pinned")


def test_regression_metric_edges(spark):
    df = spark.createDataFrame([("a", 5.0, 4.0), ("b", 3.0, 3.0), ("b", 3.0, 3.0), ("c", 3.0, 3.0), ("c", 3.0, 4.0)],
                               "g string, y double, p double")
    out = {r.g: r for r in regression_metrics(df, "y", "p", ["g"]).collect()}
    assert out["a"].r2 == 0.0 and out["b"].r2 == 1.0 and out["c"].r2 == 0.0
    assert out["a"].rmse == 1.0 and out["c"].mae == 0.5


def test_ridge_matches_numpy_closed_form(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3)) * [1.0, 10.0, 0.1]
    x[:, 2] = 7.0  # a constant feature gets coefficient 0
    y = 3 + x @ [2.0, -0.5, 1.0] + rng.normal(size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, aqi_score double")
    fit = fit_ridge(df, ["a", "b", "c"], alpha=1.0)
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1.0
    z = (x - mu) / sd
    b = np.linalg.solve(z.T @ z + np.eye(3), z.T @ (y - y.mean()))
    assert np.allclose(fit.coefficients, b, rtol=1e-9, atol=1e-9)
    assert fit.coefficients[2] == 0.0 and fit.intercept == pytest.approx(y.mean())
    pred = df.select(fit.prediction().alias("p")).toPandas()["p"].to_numpy()
    lin = fit.linear_model()
    pred2 = df.select(lin.prediction(df.columns).alias("p")).toPandas()["p"].to_numpy()
    assert np.allclose(pred, y.mean() + z @ b) and np.allclose(pred, pred2)


def test_no_python_udf_in_scoring_plan(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "pm2_5 double, pm10 double")
    for c in ["co", "no", "no2", "o3", "so2", "nh3"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    plan = scale.score_readings(df.withColumn("ow_aqi", F.lit(1))).select("aqi_score")._jdf.queryExecution().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
