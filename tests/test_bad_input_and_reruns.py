"""Odd provider responses, runs stored out of order, and saved models.  All inputs are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from smogcast import session
from smogcast.functions import timeutil
from smogcast.jobs import forecasting, forecasts, ingest as ingest_jobs, models
from smogcast.plans import registry
from smogcast.sources import payloads, tables

STATIONS = "station_id BIGINT, city STRING, lat DOUBLE, lon DOUBLE, timezone STRING"


def _landed(spark, bodies, feed="air_pollution"):
    session.prepare(spark)
    at = datetime(2026, 1, 1)
    rows = [(k, 1 + k % 2, feed, at, at, 200, body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, tables.schema_of("provider_payloads"))


def test_only_whole_json_bodies_are_valid(spark):
    bodies = ['{"list":[]} trailing', '{"list":[]}}', "{} {}", "1,2", "[1]", "null", '{"a":1,"a":2}', "{}"]
    reasons = [r.reason for r in payloads.validate(_landed(spark, bodies)).orderBy("fetch_id").collect()]
    assert reasons == ["malformed"] * 4 + ["not_object"] * 2 + [None] * 2


def test_quarantine_keeps_the_bodies_of_every_run(spark, tmp_path):
    _landed(spark, ["{}", " ", "[1]", None]).write.parquet(f"{tmp_path}/provider_payloads.parquet")
    for runs in (1, 2):
        found = ingest_jobs.payload_validation(spark, str(tmp_path), out_dir=f"{tmp_path}/out").orderBy("fetch_id").collect()
        assert [r.reason for r in found] == [None, "empty", "not_object", "empty"]
        kept = spark.read.parquet(f"{tmp_path}/out/quarantine").orderBy("fetch_id").collect()
        assert [(r.fetch_id, r.body) for r in kept] == [row for row in ((1, " "), (2, "[1]"), (3, None)) for _ in range(runs)]


def test_numbers_out_of_range_are_unreadable(spark):
    item = '{"list":[{"dt":%s,"main":{"aqi":%s},"components":{"pm2_5":80}}]}'
    bodies = [item % pair for pair in (("1700000000", "1e12"), ("1e30", "4"), ("1e14", "4"), ("1700000000", "4.9"))]
    stations = spark.createDataFrame([(1, "a", 0.0, 0.0, "UTC")], STATIONS)
    rows = payloads.parse_pollution(_landed(spark, bodies), stations).orderBy("fetch_id").collect()
    assert [(r.fetch_id, r.unix_ts, r.ow_aqi) for r in rows] == [(0, 1700000000, 0), (3, 1700000000, 4)]
    weather = payloads.parse_current_weather(_landed(spark, ['{"dt":1e30,"main":{"temp":5}}'], "weather")).first()
    assert weather.event_time == datetime(2026, 1, 1) and weather.temp == 5


def test_every_accepted_zone_has_a_local_time(spark):
    zones = spark.createDataFrame([(z,) for z in timeutil.iana_zones()], "tz STRING")
    local = zones.select("tz", timeutil.display_time(F.lit("2026-01-01").cast("timestamp"), "tz").alias("at"))
    assert {r.tz: r.at for r in local.collect()}["ROC"].endswith("+0800")


def test_older_run_never_replaces_a_newer_one(spark, small_dir, tmp_path):
    newer = forecasting.predict(spark, small_dir, horizon=4, as_of="2026-07-02", out_dir=str(tmp_path))
    older = forecasting.predict(spark, small_dir, horizon=2, as_of="2026-07-01", out_dir=str(tmp_path))
    assert older.count() * 2 == newer.count() == spark.read.parquet(f"{tmp_path}/predictions").count()
    assert [str(r[0].date()) for r in spark.read.parquet(f"{tmp_path}/predictions").select("created_at").distinct().collect()] == ["2026-07-02"]


def test_next_run_counts_on(spark, tmp_path):
    path = str(tmp_path / "model_registry")
    assert registry.next_run(spark, path) == (1, 1)
    model = registry.LinearModel(1.0, {"pm2_5": 2.0}, version=4, features=["pm2_5"])
    registry.registry_row(spark, model, "sklearn", {}, "2026-01-01 00:00:00", run_id=7).write.parquet(path)
    assert registry.next_run(spark, path) == (8, 5)
    rows = spark.createDataFrame([(3.0,)], "pm2_5 DOUBLE")
    assert models.score_with_saved(spark, str(tmp_path), rows).first().prediction == 7.0


def test_unreadable_tables_are_no_empty_ones(spark, tmp_path):
    assert tables.scan_table(spark, str(tmp_path / "none"), "a INT").count() == 0
    with pytest.raises(Exception):
        tables.scan_table(spark, "nosuchstore://bucket/table", "a INT").count()


def test_accuracy_by_lead_time(spark, small_dir):
    found = {r.forecast_horizon: r for r in forecasts.forecast_accuracy_by_horizon(spark, small_dir).collect()}
    log = tables.read(spark, small_dir, "forecast_log")
    assert set(found) == {r[0] for r in log.select("forecast_horizon").distinct().collect()}
    assert all((r.n == 0) == (r.rmse is None) and (r.n == 0 or r.rmse >= r.mae >= 0) for r in found.values())


def test_model_info_takes_stored_importances(spark, small_dir, tmp_path):
    row = registry.registry_row(spark, registry.LinearModel(0.0, {"hour": 1.0}, version=3, features=["hour"]), "sklearn", {}, "2026-01-01", 1)
    row.write.parquet(f"{tmp_path}/model_registry")
    spark.createDataFrame([("hour", 0.25), ("pm2_5", 0.75)], "feature STRING, importance DOUBLE").write.parquet(f"{tmp_path}/importance/version=3")
    info = models.model_info(spark, small_dir, trained_dir=str(tmp_path)).orderBy("rank").collect()
    assert [(r.serving_version, r.importance_version, r.importance_source, r.feature) for r in info] == [(3, 3, "stored", "pm2_5"), (3, 3, "stored", "hour")]
