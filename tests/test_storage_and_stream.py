"""Stored-table jobs are idempotent, and the stream converges to the batch result."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta
from pyspark.sql import functions as F

from smogcast.columns import KEY, POLLUTANTS, TIME, WEATHER
from smogcast.jobs import forecasts, ingest, maintenance
from smogcast.jobs.common import features, tables
from smogcast.sources import store
from smogcast.sources.tables import read, schema_of
from tests.compare import same_rows, spark_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="smogcast-test-")


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    path = os.path.join(scratch(), "t")
    first = spark.createDataFrame([(1, "2026-01-01 00:00:00", 1.0, "a"), (1, "2026-01-02 00:00:00", 2.0, "b")],
                                  "station_id long, event_time string, v double, w string").withColumn(
        TIME, F.to_timestamp(TIME))
    store.upsert(spark, path, first, [KEY, TIME])
    incoming = spark.createDataFrame([(1, "2026-01-02 00:00:00", 9.0, None)],
                                     "station_id long, event_time string, v double, w string").withColumn(
        TIME, F.to_timestamp(TIME))
    store.upsert(spark, path, incoming, [KEY, TIME])
    once = spark_rows(spark.read.parquet(path).select(KEY, TIME, "v", "w"))
    store.upsert(spark, path, incoming, [KEY, TIME])
    store.upsert(spark, path, incoming.limit(0), [KEY, TIME])
    twice = spark_rows(spark.read.parquet(path).select(KEY, TIME, "v", "w"))
    assert same_rows(once, twice) is None
    assert sorted((r[2], r[3]) for r in once) == [(1.0, "a"), (9.0, None)]


def test_upsert_with_order_keeps_newer_rows(spark):
    path = os.path.join(scratch(), "t")
    new = spark.createDataFrame([(1, "2026-01-01 00:00:00", 5.0, 2)], "station_id long, event_time string, v double, "
                                "seq int").withColumn(TIME, F.to_timestamp(TIME))
    old = new.withColumn("v", F.lit(1.0)).withColumn("seq", F.lit(1))
    store.upsert(spark, path, new, [KEY, TIME], order=[F.col("seq")])
    store.upsert(spark, path, old, [KEY, TIME], order=[F.col("seq")])
    assert spark.read.parquet(path).first().v == 5.0


def test_upsert_table_job_twice_gives_same_table(spark, small_dir):
    out = scratch()
    a = spark_rows(ingest.upsert_table(spark, small_dir, out_dir=out))
    b = spark_rows(ingest.upsert_table(spark, small_dir, out_dir=scratch()))
    assert same_rows(a, b) is None
    origins = {r[-1] for r in a}
    assert origins == {"stored", "incoming"}


def test_repair_second_run_writes_nothing(spark, small_dir):
    out = scratch()
    changed = maintenance.repair(spark, small_dir, out_dir=out).count()
    assert changed > 0
    again = maintenance.repair_table(spark, f"{out}/air_history")
    assert again["rows_written"] == 0 and again["scores_corrected"] == 0


def test_repair_stores_the_rows_that_it_counts_and_writes(spark, tmp_path):
    # Readings made up for this test; their stored scores are wrong.
    columns = [f.name for f in schema_of("air_history").fields]
    hours = [datetime(2026, 3, 1, 20) + timedelta(hours=k) for k in range(6)]
    rows = [{"station_id": 1, "event_time": at, "ingested_at": at, "unix_ts": 7, "pm2_5": 80.0, "aqi_score": 1.0} for at in hours]
    path = f"{tmp_path}/air"
    table = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema_of("air_history"))
    store.write_table(store.with_date_partition(table), path)
    counts = maintenance.repair_table(spark, path, f"{tmp_path}/changed")
    kept = spark.read.parquet(f"{tmp_path}/changed")
    assert counts == {"rows": 6, "rows_written": 6, "scores_corrected": 6, "pollutants_corrected": 6} and kept.count() == 6
    after = spark.read.parquet(path)
    assert after.count() == 6 and {r.unix_ts for r in after.collect()} == {7}
    assert after.select("station_id", "event_time", "aqi_score").exceptAll(kept.select("station_id", "event_time", "aqi_score")).count() == 0


def test_backfill_rerun_changes_no_stored_row(spark, small_dir):
    out = scratch()
    first = spark_rows(ingest.backfill(spark, small_dir, out_dir=out))
    stored = spark_rows(spark.read.parquet(f"{out}/features"))
    second = spark_rows(ingest.backfill(spark, small_dir, out_dir=out))
    assert same_rows(first, second) is None
    assert same_rows(stored, spark_rows(spark.read.parquet(f"{out}/features"))) is None
    assert all(r[1] == 1441 for r in first)


def test_prediction_log_keeps_every_run(spark, odd_dir):
    out = scratch()
    runs = [forecasts.prediction_log(spark, odd_dir, out_dir=out) for _ in range(2)]
    log = read(spark, odd_dir, "forecast_log").toPandas().drop_duplicates("prediction_id")
    newest = log.sort_values(["created_at", "forecast_run_id"]).groupby(KEY).tail(1).set_index(KEY)
    log = log[[(r.created_at, r.forecast_run_id) == (newest.created_at[r.station_id], newest.forecast_run_id[r.station_id]) for r in log.itertuples()]]
    alerting = sorted((r.station_id, r.event_time) for r in log[log.predicted_aqi_score >= 101].itertuples())
    for run in runs:
        assert sorted((r.station_id, r.event_time) for r in run.toPandas().itertuples()) == alerting
    stored = spark.read.parquet(f"{out}/prediction_log")
    assert stored.count() == 2 * len(log) and stored.select("run").distinct().count() == 2
    assert spark.read.parquet(f"{out}/alerts").count() == 2 * len(alerting)


def test_split_parts_hold_the_feature_rows(spark, odd_dir):
    out = scratch()
    weather = ingest.split_raw(spark, odd_dir, out_dir=out).toPandas().set_index([KEY, TIME]).sort_index()
    air = spark.read.parquet(f"{out}/air_raw").toPandas().set_index([KEY, TIME]).sort_index()
    whole = features(tables(spark, odd_dir)).toPandas().set_index([KEY, TIME]).sort_index()
    assert weather.equals(whole[WEATHER]) and air[[*POLLUTANTS, "aqi_score"]].equals(whole[[*POLLUTANTS, "aqi_score"]])
    assert all(t.timestamp() == u for (_, t), u in air.unix_ts.items())
