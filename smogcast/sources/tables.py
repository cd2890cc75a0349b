"""Declared schemas of the stored tables and readers that apply them.

Tables are Parquet folders or files named ``<base>/<name>.parquet``.  Reading
with a declared schema keeps column types stable when files evolve: a column
absent from the files reads as NULL, and a missing table reads as empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from smogcast.functions.scale import clean_double

SCHEMAS: dict[str, str] = {
    "stations": (
        "station_id BIGINT, city STRING, station_name STRING, lat DOUBLE, lon DOUBLE, timezone STRING, "
        "elevation_m DOUBLE, commissioned_at TIMESTAMP"
    ),
    "air_history": (
        "station_id BIGINT, city STRING, lat DOUBLE, lon DOUBLE, event_time TIMESTAMP, unix_ts BIGINT, "
        "ow_aqi INT, aqi_score DOUBLE, aqi_category STRING, primary_pollutant STRING, co DOUBLE, no DOUBLE, "
        "no2 DOUBLE, o3 DOUBLE, so2 DOUBLE, pm2_5 DOUBLE, pm10 DOUBLE, nh3 DOUBLE, aqi_lag_1h DOUBLE, "
        "aqi_rolling_3h DOUBLE, aqi_rolling_24h DOUBLE, aqi_change_rate DOUBLE, ingested_at TIMESTAMP"
    ),
    "weather_obs": (
        "station_id BIGINT, event_time TIMESTAMP, temp DOUBLE, feels_like DOUBLE, pressure DOUBLE, "
        "humidity DOUBLE, wind_speed DOUBLE, wind_deg DOUBLE, clouds DOUBLE, source STRING, ingested_at TIMESTAMP"
    ),
    "provider_payloads": (
        "fetch_id BIGINT, station_id BIGINT, feed STRING, requested_at TIMESTAMP, landed_at TIMESTAMP, "
        "http_status INT, body STRING"
    ),
    "forecast_log": (
        "prediction_id BIGINT, forecast_run_id BIGINT, station_id BIGINT, event_time TIMESTAMP, "
        "forecast_horizon INT, predicted_aqi_score DOUBLE, model_version INT, model_name STRING, created_at TIMESTAMP"
    ),
    "alert_log": (
        "alert_id BIGINT, station_id BIGINT, event_time TIMESTAMP, predicted_aqi_score DOUBLE, "
        "alert_level STRING, created_at TIMESTAMP"
    ),
    "latest_status": (
        "station_id BIGINT, city STRING, event_time TIMESTAMP, aqi_score DOUBLE, aqi_category STRING, "
        "primary_pollutant STRING, pm2_5 DOUBLE, pm10 DOUBLE, temp DOUBLE, humidity DOUBLE, updated_at TIMESTAMP"
    ),
    "model_registry": (
        "run_id BIGINT, name STRING, version INT, status STRING, stage STRING, model_name STRING, "
        "model_type STRING, feature_columns ARRAY<STRING>, metrics MAP<STRING, DOUBLE>, intercept DOUBLE, "
        "coefficients ARRAY<STRUCT<feature: STRING, weight: DOUBLE>>, trained_at TIMESTAMP"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    return df.withColumns({c: clean_double(c) for c in doubles}) if doubles else df


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is no table: no such path, or a folder without files."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def scan_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with a declared schema; a missing table is an empty one."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        df = spark.createDataFrame([], schema)
    return nan_to_null(df)


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables under ``base`` with its declared schema."""
    return scan_table(spark, table_path(base, name), schema_of(name))


class Tables:
    """Lazy access to the known tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read(self.spark, self.base, name)
