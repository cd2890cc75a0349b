"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant is one query over views named after the tables.  The tests run
it with DuckDB and compare its rows with the Spark job's.  Literals are cast to
DOUBLE so both engines compute with the same binary values.
"""

from __future__ import annotations

from smogcast.functions.scale import BREAKPOINTS, MOLAR_VOLUME, MOLECULAR_WEIGHT


def _d(x) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def _clean(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def _band_value(p: str) -> str:
    if p in ("o3", "co"):
        return f"(({p} * {_d(MOLAR_VOLUME)} / {_d(MOLECULAR_WEIGHT[p])}) / {_d(1000.0)})"
    if p in ("no2", "so2"):
        return f"({p} * {_d(MOLAR_VOLUME)} / {_d(MOLECULAR_WEIGHT[p])})"
    return p


def _sub_index(p: str) -> str:
    c = _band_value(p)
    parts = []
    for c_lo, c_hi, i_lo, i_hi in BREAKPOINTS[p]:
        val = f"(({_d(float(i_hi))} - {_d(float(i_lo))}) / ({_d(c_hi)} - {_d(c_lo)})) * ({c} - {_d(c_lo)}) + {_d(float(i_lo))}"
        parts.append(f"WHEN {c} >= {_d(c_lo)} AND {c} <= {_d(c_hi)} THEN {val}")
    raw = "CASE " + " ".join(parts) + " END"
    return f"CASE WHEN ({raw}) IS NULL THEN NULL ELSE least(greatest(({raw}), 0.0), 500.0) END"


SCORED = ["pm2_5", "pm10", "o3", "co", "no2", "so2"]
POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
_SUBS = ", ".join(f"{_sub_index(p)} AS s_{p}" for p in SCORED)
_TOP = "greatest(" + ", ".join(f"s_{p}" for p in SCORED) + ")"
_PRIMARY = "CASE " + " ".join(f"WHEN s_{p} = {_TOP} THEN '{p}'" for p in SCORED) + " ELSE 'unknown' END"
_LEVEL_SCORE = "CASE ow_aqi WHEN 1 THEN 25.0 WHEN 2 THEN 75.0 WHEN 3 THEN 125.0 WHEN 4 THEN 175.0 WHEN 5 THEN 250.0 ELSE 0.0 END"


def _category(s: str) -> str:
    return (f"CASE WHEN {s} IS NULL OR isnan({s}) THEN NULL WHEN {s} <= 50 THEN 'Good' WHEN {s} <= 100 THEN 'Moderate' "
            f"WHEN {s} <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN {s} <= 200 THEN 'Unhealthy' "
            f"WHEN {s} <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END")


def _alert(s: str) -> str:
    return (f"CASE WHEN {s} IS NULL OR isnan({s}) THEN NULL WHEN {s} >= 301 THEN 'hazardous' "
            f"WHEN {s} >= 201 THEN 'very_unhealthy' WHEN {s} >= 151 THEN 'unhealthy' "
            f"WHEN {s} >= 101 THEN 'sensitive_groups' ELSE 'normal' END")


def _utc(col: str) -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS TIMESTAMP)"


# Every stored reading with its sub-indices, component score and primary pollutant.
SCORED_READINGS_SQL = f"""
SELECT station_id, {_utc('event_time')} AS event_time, {_utc('ingested_at')} AS ingested_at, ow_aqi,
       {', '.join(f'{_clean(p)} AS {p}' for p in POLLUTANTS)}
FROM air_history
"""

SUB_INDICES_SQL = f"""
WITH r AS ({SCORED_READINGS_SQL})
SELECT station_id, event_time, {', '.join(f'{_sub_index(p)} AS sub_{p}' for p in SCORED)} FROM r
"""

COMPONENT_SCORE_SQL = f"""
WITH r AS ({SCORED_READINGS_SQL}), s AS (SELECT *, {_SUBS} FROM r)
SELECT station_id, event_time, ingested_at, round_even({_TOP}, 0) AS component_score FROM s
"""

PRIMARY_POLLUTANT_SQL = f"""
WITH r AS ({SCORED_READINGS_SQL}), s AS (SELECT *, {_SUBS} FROM r)
SELECT station_id, event_time, ingested_at, {_PRIMARY} AS "primary" FROM s
"""

PROVIDER_FALLBACK_SQL = f"""
WITH r AS ({SCORED_READINGS_SQL}), s AS (SELECT *, {_SUBS} FROM r)
SELECT station_id, event_time, ingested_at, coalesce(round_even({_TOP}, 0), {_LEVEL_SCORE}) AS aqi_score,
       {_TOP} IS NULL AS used_fallback
FROM s
"""

GAS_UNITS_SQL = f"""
WITH r AS ({SCORED_READINGS_SQL})
SELECT station_id, event_time, {_band_value('o3')} AS o3_ppm, {_band_value('co')} AS co_ppm,
       {_band_value('no2')} AS no2_ppb, {_band_value('so2')} AS so2_ppb
FROM r
"""

# The hourly series: one rescored reading per station and UTC hour, last arrival winning.
HOURLY_SERIES_SQL = f"""
WITH r AS ({SCORED_READINGS_SQL}),
ranked AS (
  SELECT *, date_trunc('hour', event_time) AS hr,
         row_number() OVER (PARTITION BY station_id, date_trunc('hour', event_time)
           ORDER BY ingested_at DESC, event_time DESC, pm2_5 DESC NULLS LAST, pm10 DESC NULLS LAST,
                    o3 DESC NULLS LAST, co DESC NULLS LAST, no2 DESC NULLS LAST, so2 DESC NULLS LAST,
                    no DESC NULLS LAST, nh3 DESC NULLS LAST, ow_aqi DESC NULLS LAST) AS rn
  FROM r),
s AS (SELECT *, {_SUBS} FROM ranked WHERE rn = 1),
scored AS (
  SELECT station_id, hr AS event_time, ow_aqi, {', '.join(POLLUTANTS)},
         coalesce(round_even({_TOP}, 0), {_LEVEL_SCORE}) AS aqi_score, {_PRIMARY} AS primary_pollutant
  FROM s)
SELECT station_id, event_time, ow_aqi, {', '.join(POLLUTANTS)}, aqi_score, {_category('aqi_score')} AS aqi_category,
       primary_pollutant
FROM scored
"""

DATASET_COVERAGE_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL})
SELECT station_id, count(*) AS n_rows, min(event_time) AS first_time, max(event_time) AS last_time
FROM h GROUP BY station_id
"""

CATEGORY_COUNTS_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL})
SELECT station_id, aqi_category, count(*) AS hours FROM h GROUP BY station_id, aqi_category
"""

POLLUTANT_COUNTS_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL}),
c AS (SELECT station_id, primary_pollutant, count(*) AS hours FROM h GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY hours DESC, primary_pollutant) AS rank FROM c)
SELECT station_id, primary_pollutant, hours, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

SCORE_DISTRIBUTION_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL})
SELECT station_id, count(aqi_score) AS n, avg(aqi_score) AS mean, stddev_samp(aqi_score) AS std,
       min(aqi_score) AS min,
       quantile_cont(aqi_score, 0.10) AS p10, quantile_cont(aqi_score, 0.25) AS p25,
       quantile_cont(aqi_score, 0.50) AS p50, quantile_cont(aqi_score, 0.75) AS p75,
       quantile_cont(aqi_score, 0.90) AS p90, max(aqi_score) AS max
FROM h GROUP BY station_id
"""

WORST_HOURS_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY aqi_score DESC, event_time) AS rank FROM h)
SELECT station_id, CAST(rank AS INTEGER) AS rank, event_time, aqi_score, aqi_category, primary_pollutant
FROM r WHERE rank <= 10
"""

RECENT_ROWS_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_time DESC) AS rank FROM h)
SELECT station_id, CAST(rank AS INTEGER) AS rank, event_time, aqi_score, aqi_category FROM r WHERE rank <= 24
"""

# Lag, rolling means and change over rows of each station's hourly series.
LAG_FEATURES_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL}),
w AS (
  SELECT station_id, event_time, aqi_score,
         coalesce(lag(aqi_score) OVER o, aqi_score) AS aqi_lag_1h,
         avg(aqi_score) OVER (o ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS m3,
         avg(aqi_score) OVER (o ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS m24
  FROM h WINDOW o AS (PARTITION BY station_id ORDER BY event_time))
SELECT station_id, event_time, aqi_lag_1h, coalesce(m3, aqi_lag_1h) AS aqi_rolling_3h,
       coalesce(m24, aqi_lag_1h) AS aqi_rolling_24h, coalesce(aqi_score - aqi_lag_1h, 0.0) AS aqi_change_rate
FROM w
"""

LAG_FEATURE_SQL = f"SELECT station_id, event_time, aqi_lag_1h FROM ({LAG_FEATURES_SQL})"
ROLLING_MEANS_SQL = f"SELECT station_id, event_time, aqi_rolling_3h, aqi_rolling_24h FROM ({LAG_FEATURES_SQL})"
CHANGE_RATE_SQL = f"SELECT station_id, event_time, aqi_change_rate FROM ({LAG_FEATURES_SQL})"

MISSING_HOURS_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL}),
span AS (SELECT station_id, min(event_time) AS a, max(event_time) AS b FROM h GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS event_time FROM span)
SELECT g.station_id, g.event_time FROM grid g
ANTI JOIN h ON g.station_id = h.station_id AND g.event_time = h.event_time
"""

CONTINUITY_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL})
SELECT station_id, CAST(744 AS BIGINT) AS expected_hours, count(*) AS observed_hours,
       744 - count(*) FILTER (WHERE event_time BETWEEN TIMESTAMP '2026-01-01 00:00:00'
                                               AND TIMESTAMP '2026-01-31 23:00:00') AS missing_hours
FROM h GROUP BY station_id
"""

FRESHNESS_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL}),
l AS (SELECT station_id, max(event_time) AS latest_time FROM h GROUP BY station_id),
a AS (SELECT s.station_id, l.latest_time,
             greatest(epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(l.latest_time), 0) / 60000000.0 AS age
      FROM stations s LEFT JOIN l USING (station_id))
SELECT station_id, latest_time, CAST(age AS DOUBLE) AS age_minutes,
       CASE WHEN latest_time IS NULL THEN 'unknown' WHEN age <= 180 THEN 'fresh' ELSE 'stale' END AS status
FROM a
"""

NORMALIZE_TIME_SQL = f"""
SELECT station_id, unix_ts, make_timestamp(unix_ts * 1000000) AS utc_time, count(*) AS n_rows,
       count(*) FILTER (WHERE {_utc('event_time')} <> make_timestamp(unix_ts * 1000000)) AS n_mismatch
FROM air_history GROUP BY station_id, unix_ts
"""

# Logged forecasts, one row per prediction id.
PREDICTIONS_SQL = f"""
SELECT DISTINCT ON (prediction_id) prediction_id, forecast_run_id, station_id, {_utc('event_time')} AS event_time,
       forecast_horizon, CASE WHEN isnan(predicted_aqi_score) THEN NULL ELSE predicted_aqi_score END AS score,
       {_utc('created_at')} AS created_at
FROM forecast_log
"""

AQI_CATEGORY_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
l AS (SELECT prediction_id, CASE WHEN score IS NULL THEN NULL WHEN score <= 50 THEN 1 WHEN score <= 100 THEN 2
             WHEN score <= 150 THEN 3 WHEN score <= 200 THEN 4 WHEN score <= 300 THEN 5 ELSE 6 END AS level FROM p)
SELECT prediction_id, level,
       ['Good', 'Moderate', 'Unhealthy for Sensitive Groups', 'Unhealthy', 'Very Unhealthy', 'Hazardous'][level] AS category,
       ['#2e7d32', '#f9a825', '#ef6c00', '#c62828', '#6a1b9a', '#7f1d1d'][level] AS colour
FROM l
"""

ALERT_LEVEL_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}) SELECT prediction_id, {_alert('score')} AS alert_level FROM p
"""

ANNOTATED_PREDICTIONS_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
c AS (SELECT *, CASE WHEN score IS NULL THEN NULL ELSE least(greatest(score, 0.0), 500.0) END AS clamped FROM p)
SELECT prediction_id, station_id, event_time, forecast_horizon, created_at, clamped AS predicted_aqi_score,
       CASE WHEN clamped IS NULL THEN NULL WHEN clamped <= 50 THEN 1 WHEN clamped <= 100 THEN 2 WHEN clamped <= 150 THEN 3
            WHEN clamped <= 200 THEN 4 WHEN clamped <= 300 THEN 5 ELSE 6 END AS predicted_aqi_level,
       {_category('clamped')} AS aqi_category, {_alert('clamped')} AS alert_level
FROM c
"""

ALERT_ROWS_SQL = f"""
SELECT prediction_id, station_id, event_time, forecast_horizon, created_at, predicted_aqi_score, alert_level
FROM ({ANNOTATED_PREDICTIONS_SQL}) WHERE alert_level IS NOT NULL AND alert_level <> 'normal'
"""

ALERT_SEVERITY_SQL = """
WITH a AS (SELECT alert_id, regexp_replace(lower(trim(alert_level)), '\\s+', '_', 'g') AS c FROM alert_log)
SELECT alert_id, c AS alert_class,
       CASE c WHEN 'sensitive_groups' THEN 1 WHEN 'unhealthy' THEN 2 WHEN 'very_unhealthy' THEN 3
              WHEN 'hazardous' THEN 4 ELSE 0 END AS severity,
       CASE c WHEN 'sensitive_groups' THEN 'Sensitive group alert' WHEN 'unhealthy' THEN 'Health alert'
              WHEN 'very_unhealthy' THEN 'Serious health alert' WHEN 'hazardous' THEN 'Emergency hazardous alert'
              ELSE 'No alert' END AS message
FROM a
"""

NEWEST_FORECAST_PER_HOUR_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, event_time
                                ORDER BY created_at DESC, forecast_run_id DESC, prediction_id DESC) AS rn
  FROM ({PREDICTIONS_SQL})),
keep AS (SELECT prediction_id FROM r WHERE rn = 1)
SELECT a.station_id, a.event_time, a.prediction_id, a.forecast_horizon, a.created_at, a.predicted_aqi_score,
       a.predicted_aqi_level, a.aqi_category, a.alert_level
FROM ({ANNOTATED_PREDICTIONS_SQL}) a SEMI JOIN keep USING (prediction_id)
"""

RECENT_ALERTS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_time DESC, alert_id DESC) AS rank
           FROM alert_log)
SELECT station_id, CAST(rank AS INTEGER) AS rank, alert_id, CAST(event_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time,
       predicted_aqi_score, regexp_replace(lower(trim(alert_level)), '\\s+', '_', 'g') AS alert_level
FROM r WHERE rank <= 20
"""

MODEL_VERSION_SQL = """
WITH r AS (
  SELECT name, version,
         coalesce(lower(status) IN ('approved', 'production', 'prod') OR lower(stage) IN ('approved', 'production', 'prod'),
                  false) AS ok
  FROM model_registry),
b AS (SELECT name, arg_max(version, (CASE WHEN ok THEN 1 ELSE 0 END, version)) AS version,
             bool_or(ok) AS any_ok FROM r GROUP BY name)
SELECT name, version, CASE WHEN any_ok THEN 'approved' ELSE 'highest' END AS reason FROM b
"""

MODEL_SELECTION_SQL = """
WITH r AS (SELECT name, version, model_name, metrics['rmse'] AS rmse,
                  CASE model_name WHEN 'ridge' THEN 0 WHEN 'random_forest' THEN 1
                       WHEN 'hist_gradient_boosting' THEN 2 WHEN 'dense_network' THEN 3 ELSE 4 END AS fam
           FROM model_registry),
k AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY rmse, fam, version) AS rn FROM r WHERE rmse IS NOT NULL)
SELECT name, version, model_name, rmse FROM k WHERE rn = 1
"""

# Each station's zone: its timezone when it is a known zone name, else UTC.
STATION_ZONES_SQL = """
SELECT station_id, CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone ELSE 'UTC' END AS tz
FROM stations
"""

# The hourly series with each reading's zone and local wall time.
LOCAL_HOURLY_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL}), z AS ({STATION_ZONES_SQL}),
j AS (SELECT h.*, coalesce(z.tz, 'UTC') AS tz FROM h LEFT JOIN z USING (station_id))
SELECT *, timezone(tz, event_time AT TIME ZONE 'UTC') AS local_time FROM j
"""

TIME_FEATURES_SQL = f"""
SELECT station_id, event_time, CAST(hour(local_time) AS INTEGER) AS hour, CAST(day(local_time) AS INTEGER) AS day,
       CAST(month(local_time) AS INTEGER) AS month, CAST(isodow(local_time) - 1 AS INTEGER) AS weekday,
       CASE WHEN isodow(local_time) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM ({LOCAL_HOURLY_SQL})
"""

DISPLAY_TIME_SQL = f"""
WITH l AS (SELECT *, CAST(epoch(local_time) - epoch(event_time) AS BIGINT) AS off FROM ({LOCAL_HOURLY_SQL}))
SELECT station_id, event_time,
       strftime(local_time, '%Y-%m-%dT%H:%M:%S') || CASE WHEN off < 0 THEN '-' ELSE '+' END
         || lpad(CAST(abs(off) // 3600 AS VARCHAR), 2, '0') || lpad(CAST((abs(off) % 3600) // 60 AS VARCHAR), 2, '0')
         AS event_time_local,
       tz AS event_timezone
FROM l
"""

STATION_DAILY_AQI_SQL = f"""
WITH d AS (SELECT station_id, CAST(local_time AS DATE) AS local_date, count(*) AS hours, avg(aqi_score) AS mean_aqi,
                  max(aqi_score) AS max_aqi
           FROM ({LOCAL_HOURLY_SQL}) GROUP BY ALL)
SELECT *, {_category('max_aqi')} AS worst_category FROM d
"""

HOURLY_PROFILE_SQL = f"""
SELECT station_id, CAST(hour(local_time) AS INTEGER) AS hour, avg(aqi_score) AS mean, min(aqi_score) AS min,
       max(aqi_score) AS max, count(aqi_score) AS count
FROM ({LOCAL_HOURLY_SQL}) GROUP BY ALL
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT station_id, CAST(isodow(local_time) - 1 AS INTEGER) AS weekday, dayname(local_time) AS day_name,
       avg(aqi_score) AS mean, min(aqi_score) AS min, max(aqi_score) AS max, count(aqi_score) AS count
FROM ({LOCAL_HOURLY_SQL}) GROUP BY ALL
"""

POLLUTANT_SUMMARY_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL}),
u AS (UNPIVOT (SELECT station_id, co, no2, o3, so2, pm2_5, pm10, nh3 FROM h)
      ON co, no2, o3, so2, pm2_5, pm10, nh3 INTO NAME pollutant VALUE value)
SELECT station_id, pollutant, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.5) AS median, max(value) AS max
FROM u GROUP BY ALL
"""

HISTORY_STATS_SQL = f"""
WITH h AS ({HOURLY_SERIES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_time DESC) AS rn FROM h),
v AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_time DESC) AS pos
      FROM r WHERE rn <= 48 AND aqi_score IS NOT NULL),
a AS (SELECT station_id, max(aqi_score) FILTER (WHERE pos = 1) AS last, max(aqi_score) FILTER (WHERE pos = 2) AS prev,
             avg(aqi_score) FILTER (WHERE pos <= 3) AS m3, avg(aqi_score) FILTER (WHERE pos <= 24) AS m24
      FROM v GROUP BY station_id)
SELECT s.station_id, coalesce(last, 100.0) AS aqi_lag_1h, coalesce(m3, 100.0) AS aqi_rolling_3h,
       coalesce(m24, 100.0) AS aqi_rolling_24h, coalesce(last - prev, 0.0) AS aqi_change_rate
FROM stations s LEFT JOIN a USING (station_id)
"""

ALERT_SUMMARY_SQL = f"""
WITH c AS ({NEWEST_FORECAST_PER_HOUR_SQL}),
s AS (SELECT *, CASE alert_level WHEN 'sensitive_groups' THEN 1 WHEN 'unhealthy' THEN 2 WHEN 'very_unhealthy' THEN 3
                  WHEN 'hazardous' THEN 4 ELSE 0 END AS sev,
             alert_level IS NOT NULL AND alert_level <> 'normal' AS alerting FROM c),
g AS (SELECT station_id, count(*) FILTER (WHERE alerting) AS alert_hours,
             arg_max(alert_level, sev) FILTER (WHERE alerting) AS worst FROM s GROUP BY station_id)
SELECT station_id, alert_hours, coalesce(worst, 'normal') AS worst_alert,
       CASE coalesce(worst, 'normal') WHEN 'sensitive_groups' THEN 1 WHEN 'unhealthy' THEN 2 WHEN 'very_unhealthy' THEN 3
            WHEN 'hazardous' THEN 4 ELSE 0 END AS worst_severity
FROM g
"""

REGRESSION_METRICS_SQL = f"""
WITH c AS ({NEWEST_FORECAST_PER_HOUR_SQL}), h AS ({HOURLY_SERIES_SQL}),
p AS (SELECT h.station_id, h.aqi_score AS y, c.predicted_aqi_score AS p
      FROM c JOIN h ON c.station_id = h.station_id AND c.event_time = h.event_time
      WHERE h.aqi_score IS NOT NULL AND c.predicted_aqi_score IS NOT NULL),
g AS (SELECT station_id, count(*) AS n, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae,
             sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst FROM p GROUP BY station_id)
SELECT station_id, n, sqrt(mse) AS rmse, mae,
       CASE WHEN n <= 1 THEN 0.0 WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2
FROM g
"""

# Weather reduced to one row per station and instant: latest ingest, then source, then temperature.
WEATHER_INSTANTS_SQL = f"""
WITH w AS (
  SELECT station_id, {_utc('event_time')} AS event_time, {_utc('ingested_at')} AS ingested_at,
         CASE source WHEN 'cache' THEN 3 WHEN 'current' THEN 2 WHEN 'forecast' THEN 1 ELSE 0 END AS src,
         {', '.join(f'{_clean(c)} AS {c}' for c in ['temp', 'feels_like', 'pressure', 'humidity', 'wind_speed', 'wind_deg', 'clouds'])}
  FROM weather_obs),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, event_time
        ORDER BY ingested_at DESC, src DESC, temp DESC NULLS LAST, feels_like DESC NULLS LAST, pressure DESC NULLS LAST,
                 humidity DESC NULLS LAST, wind_speed DESC NULLS LAST, wind_deg DESC NULLS LAST,
                 clouds DESC NULLS LAST) AS rn FROM w)
SELECT station_id, event_time, temp, feels_like, pressure, humidity, wind_speed, wind_deg, clouds FROM r WHERE rn = 1
"""

# Nearest weather within 90 minutes on either side; equal distances pick the earlier row.
ASOF_WEATHER_SQL = f"""
WITH h AS (SELECT station_id, event_time FROM ({HOURLY_SERIES_SQL})), w AS ({WEATHER_INSTANTS_SQL}),
b AS (SELECT h.station_id, h.event_time, w.event_time AS bt FROM h ASOF LEFT JOIN w
      ON h.station_id = w.station_id AND h.event_time >= w.event_time),
f AS (SELECT h.station_id, h.event_time, w.event_time AS ft FROM h ASOF LEFT JOIN w
      ON h.station_id = w.station_id AND h.event_time <= w.event_time),
c AS (SELECT b.station_id, b.event_time,
             CASE WHEN bt IS NOT NULL AND b.event_time - bt <= INTERVAL 90 MINUTE
                       AND (ft IS NULL OR ft - b.event_time > INTERVAL 90 MINUTE OR b.event_time - bt <= ft - b.event_time)
                  THEN bt
                  WHEN ft IS NOT NULL AND ft - b.event_time <= INTERVAL 90 MINUTE THEN ft END AS weather_time
      FROM b JOIN f ON b.station_id = f.station_id AND b.event_time = f.event_time)
SELECT c.station_id, c.event_time, c.weather_time, w.temp, w.feels_like, w.pressure, w.humidity, w.wind_speed,
       w.wind_deg, w.clouds
FROM c LEFT JOIN w ON c.station_id = w.station_id AND c.weather_time = w.event_time
"""

WEATHER_COVERAGE_SQL = f"""
WITH a AS ({ASOF_WEATHER_SQL})
SELECT station_id, avg(CASE WHEN coalesce(temp, feels_like, pressure, humidity, wind_speed, wind_deg, clouds) IS NULL
                          THEN 0.0 ELSE 1.0 END) AS coverage,
       CASE WHEN avg(CASE WHEN coalesce(temp, feels_like, pressure, humidity, wind_speed, wind_deg, clouds) IS NULL
                          THEN 0.0 ELSE 1.0 END) >= 0.5 THEN 'cached' ELSE 'sparse' END AS strategy
FROM a GROUP BY station_id
"""

ORACLES = {
    "sub_indices": SUB_INDICES_SQL,
    "aqi_score": COMPONENT_SCORE_SQL,
    "primary_pollutant": PRIMARY_POLLUTANT_SQL,
    "provider_fallback": PROVIDER_FALLBACK_SQL,
    "gas_units": GAS_UNITS_SQL,
    "hourly_dedupe": HOURLY_SERIES_SQL,
    "dataset_coverage": DATASET_COVERAGE_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "pollutant_counts": POLLUTANT_COUNTS_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "worst_hours": WORST_HOURS_SQL,
    "recent_rows": RECENT_ROWS_SQL,
    "lag_feature": LAG_FEATURE_SQL,
    "rolling_means": ROLLING_MEANS_SQL,
    "change_rate": CHANGE_RATE_SQL,
    "missing_hours": MISSING_HOURS_SQL,
    "continuity": CONTINUITY_SQL,
    "freshness": FRESHNESS_SQL,
    "normalize_time": NORMALIZE_TIME_SQL,
    "aqi_category": AQI_CATEGORY_SQL,
    "alert_level": ALERT_LEVEL_SQL,
    "annotate_predictions": ANNOTATED_PREDICTIONS_SQL,
    "alert_rows": ALERT_ROWS_SQL,
    "alert_severity": ALERT_SEVERITY_SQL,
    "newest_forecast_per_hour": NEWEST_FORECAST_PER_HOUR_SQL,
    "recent_alerts": RECENT_ALERTS_SQL,
    "model_version": MODEL_VERSION_SQL,
    "model_selection": MODEL_SELECTION_SQL,
    "time_features": TIME_FEATURES_SQL,
    "display_time": DISPLAY_TIME_SQL,
    "station_daily_aqi": STATION_DAILY_AQI_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "pollutant_summary": POLLUTANT_SUMMARY_SQL,
    "history_stats": HISTORY_STATS_SQL,
    "alert_summary": ALERT_SUMMARY_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "asof_weather": ASOF_WEATHER_SQL,
    "weather_coverage": WEATHER_COVERAGE_SQL,
}
