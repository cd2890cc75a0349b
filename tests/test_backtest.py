"""Replayed forecasts equal forecasts made from tables cut to what was known then."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.columns import WEATHER
from smogcast.jobs import forecasting
from smogcast.jobs.common import hourly, tables
from smogcast.operators.asof import asof_nearest
from smogcast.operators.hourly import hourly_series
from smogcast.plans import backtest
from smogcast.plans import forecast as fc


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replay_sees_only_what_was_known(spark, request, folder):
    t = tables(spark, request.getfixturevalue(folder))
    future, seed = backtest.replay_inputs(t.provider_payloads, t.stations, t.air_history)
    future, seed = future.cache(), {r.station_id: r.seed for r in seed.collect()}
    origins = future.select("station_id", "station", "requested_at").distinct().orderBy("station_id").collect()
    air = t.air_history.select("station_id", "event_time", "ingested_at", "ow_aqi", *["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]).cache()
    assert future.where("temp is not null").count() > 0
    for origin in [*origins[:: max(1, len(origins) // 5)], *[o for o in origins if o.station == 1][-1:]]:
        known = air.where((F.col("station_id") == origin.station) & (F.col("event_time") <= origin.requested_at) & (F.col("ingested_at") <= origin.requested_at))
        own = fc.seeds(hourly_series(known)).first()
        assert seed.get(origin.station_id) == (own and own.seed)
        landed = t.provider_payloads.where((F.col("station_id") == origin.station) & (F.col("landed_at") <= origin.requested_at))
        steps = future.where(F.col("station_id") == origin.station_id)
        plain = steps.select(F.col("station").alias("station_id"), "event_time")
        plain = asof_nearest(plain, fc.forecast_weather(landed), "station_id", "event_time", WEATHER, 5400, right_time_name="w")
        assert sorted(map(str, steps.select("event_time", *WEATHER).collect())) == sorted(map(str, plain.select("event_time", *WEATHER).collect()))


def test_backtest_measures_every_model_and_step(spark, small_dir):
    found = forecasting.model_backtest(spark, small_dir).toPandas()
    t = tables(spark, small_dir)
    future, seed = backtest.replay_inputs(t.provider_payloads, t.stations, t.air_history)
    steps = future.select("station_id", "station", "forecast_horizon", F.date_trunc("hour", "event_time").alias("event_time")).toPandas()
    scores = hourly(t).select(F.col("station_id").alias("station"), "event_time", "aqi_score").toPandas()
    last = {r.station_id: r.seed[-1] for r in seed.collect()}
    pairs = steps.merge(scores, on=["station", "event_time"], how="left")
    pairs["still"] = (pairs.aqi_score - pairs.station_id.map(last).fillna(100.0)) ** 2
    wanted = pairs.groupby("forecast_horizon").agg(n=("aqi_score", "count"), still=("still", "mean"))
    assert found.run_id.nunique() > 1 and len(found) == found.run_id.nunique() * len(wanted)
    for _, own in found.groupby("run_id"):
        own = own.set_index("forecast_horizon").sort_index()
        assert own.n.tolist() == wanted.n.tolist()
        assert np.allclose(own.persistence_rmse, np.sqrt(wanted.still), equal_nan=True)
        assert (own.rmse.isna() == (own.n == 0)).all() and (own.mae.dropna() <= own.rmse.dropna() + 1e-9).all()
