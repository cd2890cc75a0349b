"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from smogcast.jobs import featureset, forecasts, models, readings
from smogcast.jobs.reference_sql import ORACLES
from tests.compare import duck, same_rows, spark_rows

JOBS = {
    "sub_indices": readings.sub_indices,
    "aqi_score": readings.aqi_score,
    "primary_pollutant": readings.primary_pollutant,
    "provider_fallback": readings.provider_fallback,
    "gas_units": readings.gas_units,
    "hourly_dedupe": readings.hourly_dedupe,
    "dataset_coverage": readings.dataset_coverage,
    "category_counts": readings.category_counts,
    "pollutant_counts": readings.pollutant_counts,
    "score_distribution": readings.score_distribution,
    "worst_hours": readings.worst_hours,
    "recent_rows": readings.recent_rows,
    "lag_feature": readings.lag_feature,
    "rolling_means": readings.rolling_means,
    "change_rate": readings.change_rate,
    "missing_hours": readings.missing_hours,
    "continuity": readings.continuity,
    "freshness": readings.freshness,
    "normalize_time": readings.normalize_time,
    "aqi_category": forecasts.aqi_category,
    "alert_level": forecasts.alert_level,
    "annotate_predictions": forecasts.annotate_predictions,
    "alert_rows": forecasts.alert_rows,
    "alert_severity": forecasts.alert_severity,
    "newest_forecast_per_hour": forecasts.newest_forecast_per_hour,
    "recent_alerts": forecasts.recent_alerts,
    "model_version": models.model_version,
    "model_selection": models.model_selection,
    "time_features": readings.time_features,
    "display_time": readings.display_times,
    "station_daily_aqi": readings.station_daily_aqi,
    "hourly_profile": readings.hourly_profile,
    "weekday_profile": readings.weekday_profile,
    "pollutant_summary": readings.pollutant_summary,
    "history_stats": readings.history_stats,
    "alert_summary": forecasts.alert_summary,
    "regression_metrics": forecasts.regression_metrics,
    "asof_weather": featureset.asof_weather,
    "weather_coverage": featureset.weather_coverage,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = JOBS[name](spark, base)
    expected = duck(base).sql(ORACLES[name]).fetchall()
    problem = same_rows(spark_rows(df), expected)
    assert problem is None, f"{name}: {problem}"
