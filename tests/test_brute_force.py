"""Jobs without reference SQL, checked against pandas computations on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from smogcast.columns import LAGS, POLLUTANTS, WEATHER
from smogcast.jobs import featureset, forecasting, forecasts, ingest, models, readings
from smogcast.sources.tables import read


@pytest.fixture(scope="module")
def feats(spark, small_dir) -> pd.DataFrame:
    return featureset.feature_table(spark, small_dir).toPandas()


def test_missingness_matches_pandas(spark, small_dir, feats):
    got = models_frame(featureset.missingness(spark, small_dir))
    for (sid, col), pct in got.set_index(["station_id", "column_name"])["missing_pct"].items():
        rows = feats[feats.station_id == sid]
        assert pct == pytest.approx(100.0 * rows[col].isna().mean())


def test_correlations_match_pandas(spark, small_dir, feats):
    got = models_frame(featureset.correlations(spark, small_dir))
    for sid, rows in feats.groupby("station_id"):
        cands = [c for c in POLLUTANTS + WEATHER if rows[c].isna().mean() <= 0.5]
        cands += ["hour", "weekday", *LAGS]
        rs = {}
        for c in cands:
            pair = rows[[c, "aqi_score"]].dropna().astype(float)
            ok = len(pair) >= 2 and pair[c].std(ddof=0) > 0 and pair.aqi_score.std(ddof=0) > 0
            rs[c] = pair[c].corr(pair.aqi_score) if ok else None
        order = sorted(rs, key=lambda c: (rs[c] is None, -abs(rs[c]) if rs[c] is not None else 0, c))[:12]
        mine = got[got.station_id == sid].sort_values("rank")
        assert list(mine.feature) == order
        for f, r in zip(mine.feature, mine.r):
            assert (pd.isna(r) and rs[f] is None) or r == pytest.approx(rs[f], rel=1e-9, abs=1e-12)


def test_median_impute_matches_pandas(spark, small_dir, feats):
    selected = [r.feature for r in featureset_selected(spark, small_dir)]
    got = models_frame(models.median_impute(spark, small_dir))
    assert set(got.feature) == set(selected)
    for f in selected:
        col = feats[f].astype(float).replace([np.inf, -np.inf], np.nan)
        med = col.median() if col.notna().any() else 0.0
        want = col.fillna(med).sort_values().to_numpy()
        have = got[got.feature == f].value.sort_values().to_numpy()
        assert np.allclose(have, want)


def featureset_selected(spark, small_dir):
    return models.select_features(spark, small_dir).where("selected").orderBy("position").collect()


def test_batch_score_is_weighted_sum_of_aligned_values(spark, small_dir):
    aligned = models_frame(models.align_features(spark, small_dir))
    scored = models_frame(models.batch_score(spark, small_dir)).set_index(["station_id", "event_time"])
    model = models.serving_model(read_tables(spark, small_dir))
    aligned["w"] = aligned.feature.map(lambda f: model.weights.get(f, 0.0))
    sums = (aligned.value * aligned.w).groupby([aligned.station_id, aligned.event_time]).sum() + model.intercept
    assert np.allclose(scored.loc[sums.index, "prediction"].to_numpy(), sums.to_numpy())


def read_tables(spark, base):
    from smogcast.jobs.common import tables

    return tables(spark, base)


def test_latest_snapshot_keeps_absent_fields(spark, small_dir, tmp_path):
    out = models_frame(ingest.latest_snapshot(spark, small_dir, out_dir=str(tmp_path))).set_index("station_id")
    snap = read(spark, small_dir, "latest_status").toPandas().set_index("station_id")
    newest = models_frame(readings.latest_reading(spark, small_dir)).set_index("station_id")
    assert set(out.index) == set(snap.index) | set(newest.index)
    for sid, row in out.iterrows():
        if sid in newest.index:
            assert row.aqi_score == newest.loc[sid, "aqi_score"]
            assert str(row.updated_at).startswith("2026-07-01")
            if sid in snap.index:
                assert (pd.isna(row.temp) and pd.isna(snap.loc[sid, "temp"])) or row.temp == snap.loc[sid, "temp"]
        else:
            assert row.aqi_score == snap.loc[sid, "aqi_score"] or pd.isna(row.aqi_score)


def test_fallback_never_mixes_sources_and_union_keeps_all_rows(spark, small_dir):
    fb = models_frame(ingest.scan_with_fallback(spark, small_dir))
    assert (fb.groupby("station_id").source.nunique() == 1).all()
    hourly = readings.hourly_dedupe(spark, small_dir).count()
    assert (fb.source == "primary").sum() == hourly
    union = ingest.union_evolving(spark, small_dir)
    parsed = ingest.parse_pollution(spark, small_dir).count()
    stored = read(spark, small_dir, "air_history").count()
    assert union.count() == parsed + stored


def test_daily_summary_and_headline_match_pandas(spark, small_dir):
    cur = models_frame(forecasts.newest_forecast_per_hour(spark, small_dir))
    daily = models_frame(forecasts.daily_summary(spark, small_dir))
    assert daily.max_aqi.max() == pytest.approx(cur.predicted_aqi_score.max())
    per_station = cur.dropna(subset=["predicted_aqi_score"]).groupby("station_id").predicted_aqi_score
    assert daily.groupby("station_id").min_aqi.min().to_dict() == pytest.approx(per_station.min().to_dict())
    ann = models_frame(forecasts.annotate_predictions(spark, small_dir))
    log = read(spark, small_dir, "forecast_log").toPandas()
    head = models_frame(forecasts.forecast_headline(spark, small_dir)).set_index("station_id")
    newest = log.sort_values(["created_at", "forecast_run_id"]).groupby("station_id").tail(1)
    for _, run in newest.iterrows():
        rows = ann[(ann.station_id == run.station_id) & ann.prediction_id.isin(
            log[(log.station_id == run.station_id) & (log.forecast_run_id == run.forecast_run_id)
                & (log.created_at == run.created_at)].prediction_id)]
        h = head.loc[run.station_id]
        first = rows.sort_values(["forecast_horizon", "prediction_id"]).iloc[0]
        assert (pd.isna(h.next_score) and pd.isna(first.predicted_aqi_score)) or h.next_score == first.predicted_aqi_score
        assert h.worst_score == pytest.approx(rows.predicted_aqi_score.max()) or pd.isna(h.worst_score)


def test_alert_feed_takes_first_source_with_rows(spark, small_dir):
    feed = models_frame(forecasting.alert_feed(spark, small_dir))
    stored = models_frame(forecasts.recent_alerts(spark, small_dir))
    assert (feed.groupby("station_id").source.nunique() == 1).all()
    for sid, rows in feed.groupby("station_id"):
        if sid in set(stored.station_id):
            assert rows.source.iloc[0] == "stored_alerts" and len(rows) == (stored.station_id == sid).sum()
        assert sorted(rows["rank"]) == list(range(1, len(rows) + 1)) and len(rows) <= 20
        assert rows.alert_level.ne("normal").all()


def models_frame(df) -> pd.DataFrame:
    return df.toPandas()


def test_profile_report_equals_pandas_summaries(spark, odd_dir):
    rows = featureset.feature_table(spark, odd_dir).toPandas()
    report = featureset.eda_report(spark, odd_dir).toPandas().set_index(["section", "station_id", "item", "metric"]).sort_index()
    assert set(report.index.get_level_values("section")) == set(featureset.SECTION_KEYS)
    for station, own in rows.groupby("station_id"):
        hours = report.loc[("category_counts", station)].value
        assert {item: n for (item, _), n in hours.items()} == own.aqi_category.value_counts().to_dict()
        assert report.loc[("missingness", station, "temp", "missing_pct")].value == pytest.approx(100 * own.temp.isna().mean())
        worst = own.sort_values(["aqi_score", "event_time"], ascending=[False, True]).aqi_score.head(10)
        assert [report.loc[("worst_hours", station, str(k + 1), "aqi_score")].value for k in range(len(worst))] == worst.tolist()
