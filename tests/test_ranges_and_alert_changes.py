"""Forecast ranges and alert changes against plain loops."""

from __future__ import annotations

import math
import tempfile
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from smogcast.columns import POLLUTANTS
from smogcast.functions.scale import alert_level, clean_double, score_readings
from smogcast.jobs import forecasts, ingest
from smogcast.jobs.common import hourly, tables
from smogcast.operators import predictions as pred
from smogcast.operators.hourly import COPY_ORDER
from smogcast.streaming import alerts


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ranges_equal_quantiles_of_earlier_errors(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = tables(spark, base)
    log = pred.annotate(pred.distinct_predictions(t.forecast_log)).toPandas()
    scores = hourly(t).toPandas().set_index(["station_id", "event_time"]).aqi_score
    log["error"] = [scores.get((s, at.floor("h")), math.nan) for s, at in zip(log.station_id, log.event_time)] - log.predicted_aqi_score
    out = tempfile.mkdtemp(prefix="smogcast-test-")
    found = forecasts.forecast_intervals(spark, base, out_dir=out).toPandas().set_index("prediction_id")
    assert len(found) == len(log) and found.index.is_unique
    for row in log.itertuples():
        month = row.created_at.normalize().replace(day=1)
        errors = log.error[(log.forecast_horizon == row.forecast_horizon) & (log.event_time < month)].dropna()
        own = found.loc[row.prediction_id]
        assert own.n_errors == len(errors)
        if len(errors) and not math.isnan(row.predicted_aqi_score):
            wanted = np.clip(row.predicted_aqi_score + np.quantile(errors, [0.1, 0.9]), 0, 500)
            assert np.allclose([own.lower, own.upper], wanted) and own.lower <= own.upper
        else:
            assert math.isnan(own.lower) and math.isnan(own.upper)
    both = found.join(log.set_index("prediction_id").error).dropna(subset=["lower", "error"])
    observed = both.predicted_aqi_score + both.error
    shares = ((observed >= both.lower - 1e-9) & (observed <= both.upper + 1e-9)).groupby(both.forecast_horizon).mean()
    coverage = spark.read.parquet(f"{out}/coverage").toPandas().set_index("forecast_horizon").share_within.sort_index()
    assert coverage.index.tolist() == shares.index.tolist() and np.allclose(coverage, shares)


def _plain_changes(air) -> list[tuple]:
    rows = air.select("station_id", "event_time", "ingested_at", F.col("ow_aqi").cast("int").alias("ow_aqi"), *[clean_double(p).alias(p) for p in POLLUTANTS])
    rows = score_readings(rows).withColumn("level", alert_level("aqi_score")).toPandas()
    lowest = rows[COPY_ORDER].astype(float).fillna(-math.inf)
    rows[COPY_ORDER] = lowest
    rows = rows.sort_values(["ingested_at", "event_time", *COPY_ORDER]).drop_duplicates(["station_id", "ingested_at", "event_time"], keep="last")
    last, changes = {}, []
    for r in rows.itertuples():
        time, level = last.get(r.station_id, (pd.Timestamp.min, "normal"))
        if time < r.event_time <= r.ingested_at:
            if r.level != level:
                changes.append((r.station_id, r.event_time, r.ingested_at, r.aqi_score, level, r.level))
            last[r.station_id] = r.event_time, r.level
    return sorted(changes)


def _rows(found) -> list[tuple]:
    return sorted(found.toPandas()[alerts.CHANGE].itertuples(index=False, name=None))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_alert_changes_equal_a_plain_loop(spark, request, folder):
    base = request.getfixturevalue(folder)
    wanted = _plain_changes(tables(spark, base).air_history)
    assert len(wanted) > 5 and _rows(ingest.stream_alert_changes(spark, base)) == wanted


def test_batch_borders_and_replays_change_no_alert(spark):
    # Made up: readings of two stations, among them copies that a border between batches parts.
    hours = [(1, 0, 0, 10.0), (2, 0, 0, 200.0), (1, 1, 1, 90.0), (1, 1, 1, 300.0), (1, 0, 2, 400.0), (1, 3, 2, 400.0), (1, 2, 3, 300.0), (2, 4, 4, 5.0), (2, 4, 4, 40.0), (1, 5, 5, 8.0), (1, 5, 6, 400.0)]
    values = [(s, datetime(2026, 1, 1, at), datetime(2026, 1, 1, came, 0 if at > came else 30), 1, v) for s, at, came, v in hours]
    columns = "station_id long, event_time timestamp, ingested_at timestamp, ow_aqi int, pm2_5 double"

    def table(rows):
        return spark.createDataFrame(rows, columns).withColumns({p: F.lit(None).cast("double") for p in POLLUTANTS if p != "pm2_5"})

    wanted = _plain_changes(table(values))
    assert len(wanted) >= 4
    for borders in ([3], [1, 4, 8, 10]):
        root = tempfile.mkdtemp(prefix="smogcast-test-")
        for k, (low, high) in enumerate(zip([0, *borders], [*borders, len(values)])):
            alerts.process_batch(spark, table(values[low:high]), k, root)
            alerts.process_batch(spark, table(values[low:high]), k, root)
        assert _rows(alerts.alert_changes(spark, root)) == wanted
