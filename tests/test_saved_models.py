"""Models of every kind forecast as well after reloading as before."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.columns import LAGS
from smogcast.jobs import forecasting, models
from smogcast.jobs.common import hourly, tables
from smogcast.plans import forecast as fc


@pytest.mark.parametrize("winner", ["ridge", "random_forest", "gradient_boosting"])
def test_winner_of_any_kind_forecasts(spark, small_dir, tmp_path, winner):
    found = forecasting.retrain_and_forecast(spark, small_dir, out_dir=str(tmp_path), candidates=[winner], num_trees=6, rounds=4).collect()
    horizon = {(r.station_id, r.event_time): r.forecast_horizon for r in forecasting.forecast_horizon(spark, small_dir).collect()}
    assert {(r.station_id, r.event_time): r.forecast_horizon for r in found} == horizon
    assert {r.candidate for r in found} == {winner} and all(0 <= r.predicted_aqi_score <= 500 for r in found)
    long = {(r.station_id, r.forecast_horizon): r.predicted_aqi_score for r in found}
    short = forecasting.forecast_with_saved(spark, small_dir, str(tmp_path), horizon=5).collect()
    assert len(short) == sum(k <= 5 for _, k in long) and all(long[r.station_id, r.forecast_horizon] == r.predicted_aqi_score for r in short)

    # Step by step with the model's own scoring, for one station.
    t = tables(spark, small_dir)
    station = found[0].station_id
    scores = list(fc.seeds(hourly(t)).where(F.col("station_id") == station).first()["seed"])
    future = fc.future_inputs(t.provider_payloads, t.stations, 3).where(F.col("station_id") == station).orderBy("forecast_horizon").collect()
    run = models.saved_run(spark, str(tmp_path))
    for row in future:
        lags = [scores[-1], np.mean(scores[-3:]), np.mean(scores[-24:]), scores[-1] - scores[-2]]
        values = {**row.asDict(), **dict(zip(LAGS, map(float, lags)))}
        fed = [(*[float(values[f] or 0) for f in run.feature_columns],)]
        one = spark.createDataFrame(fed, ", ".join(f"{f} double" for f in run.feature_columns))
        scores.append(min(500.0, max(0.0, models.score_with_saved(spark, str(tmp_path), one).first()["prediction"])))
        assert long[station, row.forecast_horizon] == pytest.approx(scores[-1])
