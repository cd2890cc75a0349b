"""Jobs that parse landed responses and maintain the stored tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.columns import KEY, POLLUTANTS, TIME, WEATHER
from smogcast.jobs.common import AS_OF, features, hourly, newest_per_station, tables
from smogcast.operators.hourly import HOURLY_COLUMNS, latest_per_key, weather_hourly
from smogcast.operators.quality import weather_coverage
from smogcast.plans.features import build_feature_table
from smogcast.session import prepare, run_dir
from smogcast.sources import payloads as pl
from smogcast.sources import store


def hourly_from_parsed(parsed: DataFrame) -> DataFrame:
    """Parsed readings floored to the hour, one per station and hour.

    The latest landing wins, then the greater fetch id, then the earlier item.
    """
    rows = parsed.withColumn("__hour", F.date_trunc("hour", F.col(TIME)))
    order = [F.col("landed_at"), F.col("fetch_id"), -F.col("item_index")]
    values = [c for c in HOURLY_COLUMNS if c not in (KEY, TIME)] + ["landed_at", "fetch_id", "item_index"]
    kept = latest_per_key(rows, [KEY, "__hour"], order, values)
    return kept.withColumnRenamed("__hour", TIME)


def payload_validation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Check every landed response; invalid ones go to a quarantine table with their raw body."""
    t = tables(spark, base)
    checked = pl.validate(t.provider_payloads)
    out_dir = out_dir or run_dir(spark, "payload_validation")
    quarantine = checked.where(~F.col("valid")).select(
        "fetch_id", KEY, "feed", "http_status", "landed_at", "reason", "body")
    store.append(quarantine, f"{out_dir}/quarantine")
    return checked.select("fetch_id", KEY, "feed", "valid", "reason")


def parse_pollution(spark: SparkSession, base: str) -> DataFrame:
    """One scored reading per item of valid pollution responses."""
    t = tables(spark, base)
    return pl.parse_pollution(t.provider_payloads, t.stations).select(*pl.PARSED_POLLUTION_COLUMNS)


def parse_current_weather(spark: SparkSession, base: str) -> DataFrame:
    """One weather row per valid current-weather response."""
    df = pl.parse_current_weather(tables(spark, base).provider_payloads)
    return df.select("fetch_id", KEY, TIME, *WEATHER)


def parse_forecast_weather(spark: SparkSession, base: str) -> DataFrame:
    """One weather row per item of valid weather forecasts."""
    df = pl.parse_forecast_weather(tables(spark, base).provider_payloads)
    return df.select("fetch_id", "item_index", KEY, TIME, *WEATHER)


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Every pollutant leaf of pollution responses as a number, and whether it was text."""
    return pl.coerce_components(tables(spark, base).provider_payloads)


def time_range(spark: SparkSession, base: str, start: str = "2026-01-01 00:00:00",
               end: str = "2026-01-31 23:00:00") -> DataFrame:
    """Hourly weather for a window: rows in range, floored, last arrival kept."""
    return weather_hourly(tables(spark, base).weather_obs, start, end)


def scan_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Stored hourly history per station, or parsed readings for stations with none stored."""
    t = tables(spark, base)
    primary = hourly(t).select(KEY, TIME, "aqi_score", "pm2_5").withColumn("source", F.lit("primary"))
    parsed = hourly_from_parsed(pl.parse_pollution(t.provider_payloads, t.stations))
    secondary = parsed.join(primary.select(KEY).distinct(), on=KEY, how="left_anti")
    secondary = secondary.select(KEY, TIME, "aqi_score", "pm2_5").withColumn("source", F.lit("secondary"))
    return primary.unionByName(secondary)


def union_evolving(spark: SparkSession, base: str) -> DataFrame:
    """Stored and newly parsed readings unioned by column name."""
    t = tables(spark, base)
    stored = t.air_history.withColumn("origin", F.lit("stored"))
    parsed = pl.parse_pollution(t.provider_payloads, t.stations).select(*pl.PARSED_POLLUTION_COLUMNS)
    parsed = parsed.withColumn("origin", F.lit("parsed"))
    both = stored.unionByName(parsed, allowMissingColumns=True)
    return both.select("origin", KEY, TIME, "pm2_5", "aqi_score", "ingested_at", "fetch_id", "item_index")


def upsert_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge parsed hourly readings into the stored hourly table, incoming rows winning."""
    t = tables(spark, base)
    path = f"{out_dir or run_dir(spark, 'upsert_table')}/air_hourly"
    stored = hourly(t).withColumn("origin", F.lit("stored"))
    store.write_table(store.with_date_partition(stored), path)
    incoming = hourly_from_parsed(pl.parse_pollution(t.provider_payloads, t.stations))
    incoming = incoming.select(*HOURLY_COLUMNS).withColumn("origin", F.lit("incoming"))
    store.upsert(spark, path, incoming, [KEY, TIME])
    merged = spark.read.parquet(path)
    return merged.select(KEY, TIME, "pm2_5", "pm10", "aqi_score", "primary_pollutant", "origin")


def latest_snapshot(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Refresh the per-station snapshot from each station's newest hourly reading.

    Updated stations take all seven update fields (a NULL overwrites) and
    ``updated_at = as_of``; temperature and humidity keep their snapshot
    values.  Stations without an update keep their row.
    """
    t = tables(spark, base)
    fields = ["city", TIME, "aqi_score", "aqi_category", "primary_pollutant", "pm2_5", "pm10"]
    newest = newest_per_station(hourly(t).select(KEY, TIME, "aqi_score", "aqi_category", "primary_pollutant",
                                                  "pm2_5", "pm10"))
    update = newest.join(t.stations.select(KEY, "city"), on=KEY, how="left").withColumn("__upd", F.lit(True))
    snap = t.latest_status
    j = snap.alias("s").join(update.alias("u"), on=KEY, how="full_outer")
    has = F.col("u.__upd").isNotNull()
    cols = [F.when(has, F.col(f"u.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in fields]
    out = j.select(KEY, *cols, F.col("s.temp").alias("temp"), F.col("s.humidity").alias("humidity"),
                   F.when(has, F.lit(as_of).cast("timestamp")).otherwise(F.col("s.updated_at")).alias("updated_at"))
    path = f"{out_dir or run_dir(spark, 'latest_snapshot')}/latest_status"
    return store.overwrite_snapshot(out, path)


def split_raw(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Split the feature table into its stored air part (written) and weather part (returned)."""
    t = tables(spark, base)
    feats = features(t)
    places = t.stations.select(KEY, "city", "lat", "lon")
    air = feats.join(places, on=KEY, how="left").select(
        KEY, "city", "lat", "lon", TIME, F.unix_seconds(TIME).alias("unix_ts"), "ow_aqi", "aqi_score",
        "aqi_category", "primary_pollutant", *POLLUTANTS)
    path = f"{out_dir or run_dir(spark, 'split_raw')}/air_raw"
    store.write_table(store.with_date_partition(air), path)
    return feats.select(KEY, TIME, *WEATHER)


def backfill(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = 60,
             out_dir: str | None = None) -> DataFrame:
    """Rebuild recent history from landed history responses and report continuity per station.

    Readings and weather of ``[as_of - days, as_of]`` are reduced to hours,
    turned into feature rows and upserted into three stored tables; a rerun
    changes no stored row.
    """
    t = tables(spark, base)
    out_dir = out_dir or run_dir(spark, "backfill")
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_interval(days=F.lit(days))
    history = t.provider_payloads.where(F.col("feed") == "air_pollution/history")
    parsed = pl.parse_pollution(history, t.stations).where(F.col(TIME).between(start, end))
    # Both serve their own table and the features, so that responses are parsed once.
    readings = hourly_from_parsed(parsed).select(*HOURLY_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    weather = weather_hourly(t.weather_obs, start, end).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.upsert(spark, f"{out_dir}/air_hourly", readings, [KEY, TIME])
        store.upsert(spark, f"{out_dir}/weather_hourly", weather, [KEY, TIME])
        store.upsert(spark, f"{out_dir}/features", build_feature_table(readings, weather, t.stations), [KEY, TIME])
    finally:
        readings.unpersist()
        weather.unpersist()
    stored = spark.read.parquet(f"{out_dir}/features")
    stored = stored.where(F.col(TIME).between(start, end))
    expected = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000) + 1
    counts = stored.groupBy(KEY).agg(F.count_distinct(TIME).alias("observed_hours"))
    report = counts.join(weather_coverage(stored), on=KEY)
    return report.select(
        KEY, F.floor(expected).cast("long").alias("expected_hours"), "observed_hours",
        (F.floor(expected).cast("long") - F.col("observed_hours")).alias("missing_hours"),
        F.col("coverage").alias("weather_coverage"), "strategy",
    )



STREAM_FEATURE_COLUMNS = [KEY, TIME, "pm2_5", "pm10", "temp", "hour", "aqi_lag_1h", "aqi_rolling_3h",
                          "aqi_rolling_24h", "aqi_change_rate", "aqi_score", "aqi_category", "primary_pollutant"]


def _run_stream(spark: SparkSession, base: str, root: str) -> None:
    """Run the ingest stream over the landed responses until caught up."""
    from smogcast.sources.tables import table_path
    from smogcast.streaming import ingest as streaming

    # A glob lets the file source watch a single landed file as well as a folder of them.
    source = table_path(base, "provider_payloads").rstrip("/") + "*"
    query = streaming.start(spark, source, tables(spark, base).stations, root)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest stream over the landed responses until caught up; return the stored feature table."""
    root = out_dir or run_dir(spark, "stream_ingest")
    _run_stream(spark, base, root)
    return spark.read.parquet(f"{root}/features").select(*STREAM_FEATURE_COLUMNS)


def stream_ingest_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per landing date, responses accepted and quarantined and keys upserted, from the stream's own batch log."""
    from smogcast.streaming import ingest as streaming

    root = out_dir or run_dir(spark, "stream_ingest_report")
    _run_stream(spark, base, root)
    return streaming.report(spark.read.parquet(streaming.IngestStore(root).log))


def stream_alert_changes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Watch the stored readings as a stream until caught up; return each change of a station's alert level."""
    from smogcast.sources.tables import table_path
    from smogcast.streaming import alerts

    prepare(spark)
    root = out_dir or run_dir(spark, "stream_alert_changes")
    query = alerts.start(spark, table_path(base, "air_history").rstrip("/") + "*", root)
    query.awaitTermination()
    return alerts.alert_changes(spark, root)
