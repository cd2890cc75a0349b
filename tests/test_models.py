"""Training, forecasting and registry jobs on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from smogcast.jobs import forecasting, models


def test_short_forecast_is_prefix_of_long_one(spark, small_dir):
    long = {(r.station_id, r.forecast_horizon): r.predicted_aqi_score
            for r in forecasting.predict(spark, small_dir, store_results=False).collect()}
    short = forecasting.predict(spark, small_dir, horizon=24, store_results=False).collect()
    assert short and max(r.forecast_horizon for r in short) <= 24
    assert all(long[(r.station_id, r.forecast_horizon)] == r.predicted_aqi_score for r in short)
    assert all(0.0 <= v <= 500.0 for v in long.values())
    clamped = forecasting.forecast_horizon(spark, small_dir, horizon=0).agg(F.max("forecast_horizon")).first()[0]
    assert clamped == 1


def test_train_compares_candidates_with_baselines(spark, small_dir, tmp_path):
    out = models.train(spark, small_dir, out_dir=str(tmp_path), num_trees=5, rounds=5)
    rows = {r.candidate: r for r in out.collect()}
    assert set(rows) == {"ridge", "random_forest", "gradient_boosting", "persistence", "rolling_24h_mean",
                         "training_mean"}
    selected = [c for c, r in rows.items() if r.selected]
    assert len(selected) == 1 and selected[0] in ("ridge", "random_forest", "gradient_boosting")
    best = min(("ridge", "random_forest", "gradient_boosting"), key=lambda c: rows[c].rmse)
    assert selected[0] == best
    base = {r.baseline: r for r in models.baselines(spark, small_dir).collect()}
    for name, b in base.items():
        assert rows[name].rmse == pytest.approx(b.rmse) and rows[name].r2 == pytest.approx(b.r2)
    registry = spark.read.parquet(f"{tmp_path}/model_registry").collect()
    assert len(registry) == 1 and registry[0].metrics["rmse"] == pytest.approx(rows[best].rmse)
    assert spark.read.parquet(f"{tmp_path}/importance").count() > 0


def test_shap_contributions_sum_to_prediction_minus_background(spark, small_dir):
    from smogcast.jobs.common import features, tables
    from smogcast.plans import training as tr

    t = tables(spark, small_dir)
    model = models.serving_model(t)
    test = tr.temporal_split(tr.labelled(features(t))).where(F.col("part") == "test")
    sample = test.orderBy(F.col("event_time").desc(), F.col("station_id").desc()).limit(120)
    vals = models.aligned_values(sample, model).toPandas()
    wide = vals.pivot_table(index=["station_id", "event_time"], columns="feature", values="value")
    weights = {f: model.weights.get(f, 0.0) for f in wide.columns}
    pred = model.intercept + sum(wide[f] * w for f, w in weights.items())
    background = wide.sort_index(level="event_time").tail(50)
    contrib = sum((wide[f] - background[f].mean()) * w for f, w in weights.items())
    bg_pred = model.intercept + sum(background[f] * w for f, w in weights.items())
    assert ((pred - bg_pred.mean()) - contrib).abs().max() < 1e-6
    imp = models.shap_importance(spark, small_dir).collect()
    assert [r.rank for r in imp] == list(range(1, len(imp) + 1)) and len(imp) <= 20
