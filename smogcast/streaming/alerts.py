"""Watch stored readings as a stream and log each change of a station's alert level once.

A reading is current if it isn't dated after its arrival and is newer than the station's previous
current reading.  Late, repeated and re-ingested readings therefore change nothing.

Between micro-batches only each station's last current reading is kept, in two folders by turns: a
batch reads what the one before it left and writes the other, so a replay starts from the same state.
Each batch also has a folder of its own among the changes, which a replay overwrites.

Rows of a batch are taken in order of arrival.  The next batch may still bring a preferred copy of a station's
last reading; it then logs that reading again, and :func:`alert_changes` goes by the newest entry.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smogcast.columns import KEY, POLLUTANTS, TIME
from smogcast.functions.scale import alert_level, clean_double, score_readings
from smogcast.operators.hourly import COPY_ORDER, latest_per_key
from smogcast.sources.tables import schema_of

ARRIVAL = "ingested_at"
READING = [KEY, TIME, ARRIVAL, "ow_aqi", *POLLUTANTS]
CHANGE = [KEY, TIME, ARRIVAL, "aqi_score", "previous_level", "alert_level"]


def _candidates(batch: DataFrame, state: DataFrame | None) -> DataFrame:
    """Scored readings that may be current, one per station and both times, with each station's last one before them."""
    rows = batch.where(F.col(TIME) <= F.col(ARRIVAL)).select(
        KEY, TIME, ARRIVAL, F.col("ow_aqi").cast("int").alias("ow_aqi"), *[clean_double(p).alias(p) for p in POLLUTANTS])
    extra = {"arrival": F.col(ARRIVAL), "told_score": F.lit(None).cast("double"), "before": F.lit(None).cast("string")}
    if state is None:
        rows = rows.withColumns(extra)
    else:
        last = state.select(KEY, F.col(TIME).alias("last_time"), F.col(ARRIVAL).alias("last_arrival"))
        copy = (F.col(TIME) == F.col("last_time")) & (F.col(ARRIVAL) == F.col("last_arrival"))
        rows = rows.join(last, KEY, "left").where(F.col("last_time").isNull() | (F.col(TIME) > F.col("last_time")) | copy)
        # Whatever a later batch brings has arrived after the last reading.
        rows = rows.withColumns(extra | {"arrival": F.greatest(ARRIVAL, "last_arrival")}).drop("last_time", "last_arrival")
        rows = rows.unionByName(state.select(*READING, F.col(ARRIVAL).alias("arrival"), F.col("aqi_score").alias("told_score"), F.col("previous_level").alias("before")))
    values = F.max_by(F.struct("ow_aqi", *POLLUTANTS), F.struct(*COPY_ORDER)).alias("kept")
    kept = rows.groupBy(KEY, TIME, ARRIVAL).agg(values, *[F.max(c).alias(c) for c in extra])
    scored = score_readings(kept.select(KEY, TIME, ARRIVAL, "kept.*", *extra))
    return scored.select(*READING, *extra, "aqi_score", alert_level("aqi_score").alias("alert_level"), F.to_date("arrival").alias("day"))


def _current(rows: DataFrame) -> DataFrame:
    """Readings newer than all that arrived before them.

    Each day of a station is looked through by itself, knowing the newest reading of earlier
    days, so a station with very many readings is spread over tasks.
    """
    earlier_days = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.groupBy(KEY, "day").agg(F.max(TIME).alias("newest")).select(KEY, "day", F.max("newest").over(earlier_days).alias("newest"))
    before = Window.partitionBy(KEY, "day").orderBy("arrival", TIME).rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.join(newest, [KEY, "day"]).withColumn("newest", F.greatest("newest", F.max(TIME).over(before)))
    return seen.where(F.col("newest").isNull() | (F.col(TIME) > F.col("newest"))).drop("newest")


def _with_previous_level(current: DataFrame) -> DataFrame:
    """Add the level of the station's current reading before each, 'normal' before its first."""
    days = current.groupBy(KEY, "day").agg(F.max_by("alert_level", TIME).alias("left_at"))
    days = days.select(KEY, "day", F.lag("left_at").over(Window.partitionBy(KEY).orderBy("day")).alias("left_at"))
    previous = F.lag("alert_level").over(Window.partitionBy(KEY, "day").orderBy(TIME))
    return current.join(days, [KEY, "day"]).withColumn("previous_level", F.coalesce(previous, "left_at", "before", F.lit("normal"))).drop("left_at")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Log the level changes of one micro-batch and keep each station's last current reading."""
    state = spark.read.parquet(f"{root}/state/{(batch_id - 1) % 2}") if batch_id else None
    rows = _candidates(batch, state).persist(StorageLevel.MEMORY_AND_DISK)
    current = _with_previous_level(_current(rows)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = F.when(F.col("told_score").isNull(), F.col("alert_level") != F.col("previous_level")).otherwise(F.col("aqi_score") != F.col("told_score"))
        current.where(changed).select(*CHANGE).write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        columns = [*READING[1:], "aqi_score", "previous_level"]
        latest_per_key(current, [KEY], [F.col(TIME)], columns).write.mode("overwrite").parquet(f"{root}/state/{batch_id % 2}")
    finally:
        current.unpersist()
        rows.unpersist()


def alert_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of level that the stream has logged under ``root``."""
    logged = spark.read.parquet(f"{root}/changes")
    return latest_per_key(logged, [KEY, TIME], [F.col("batch")], CHANGE[2:]).where(F.col("alert_level") != F.col("previous_level"))


def start(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start watching the readings at ``source``.

    All files present at a start form one batch unless ``max_files_per_trigger`` is set, which suits
    folders whose files were written in order of arrival.
    """
    reader = spark.readStream.schema(schema_of("air_history"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.foreachBatch(lambda batch, batch_id: process_batch(spark, batch, batch_id, root))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
