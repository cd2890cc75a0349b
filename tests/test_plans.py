"""Plan checks: core jobs stay in the JVM and never funnel all rows into one partition."""

from __future__ import annotations

import pytest

from smogcast.jobs import featureset, forecasting, ingest, readings


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [featureset.feature_table, forecasting.recursive_forecast, ingest.parse_pollution,
                                 readings.station_daily_aqi, readings.worst_hours])
def test_no_python_and_no_single_partition(spark, small_dir, job):
    plan = physical(job(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan


def test_top_k_uses_group_limit(spark, small_dir):
    assert "WindowGroupLimit" in physical(readings.recent_rows(spark, small_dir))


def test_feature_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical(featureset.feature_table(spark, small_dir))
    assert "aqi_lag_1h:double" not in plan.split("ReadSchema")[1].split("\n")[0]
