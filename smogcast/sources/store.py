"""Writers for the stored tables: keyed upserts, snapshots and append logs.

Tables are Parquet folders partitioned by UTC date (``event_date``).  An upsert
reads only the dates its input touches (partition pruning), merges them,
stages the result and then overwrites just those dates with dynamic partition
overwrite.  Staging is needed because Spark cannot overwrite files it is still
reading.  It is safe for one writer per table and not atomic across dates.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.columns import KEY, TIME
from smogcast.sources.tables import is_missing

DATE_PARTITION = "event_date"


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None when there is none yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise


def with_date_partition(df: DataFrame, time_col: str = TIME) -> DataFrame:
    return df.withColumn(DATE_PARTITION, F.to_date(F.col(time_col)))


def clustered(df: DataFrame) -> DataFrame:
    """Bring the rows of a date together before a partitioned write.

    Adaptive execution merges small dates and splits large ones, so the number
    of files follows the data's size.
    """
    return df.hint("rebalance", DATE_PARTITION)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    clustered(df).write.mode(mode).partitionBy(DATE_PARTITION).parquet(path)


def upsert(spark: SparkSession, path: str, incoming: DataFrame, keys: list[str],
           time_col: str = TIME, order: list[Column] | None = None) -> int:
    """Replace stored rows whose key appears in ``incoming``; add the rest.

    ``incoming`` must hold one row per key.  With ``order`` the stored and the
    incoming version of a key compete and the greater ``order`` tuple wins, so
    late or replayed input cannot overwrite newer rows.  Only the dates present
    in ``incoming`` are read and rewritten.  Returns the number of touched
    dates (0 for empty input, which changes nothing).
    """
    incoming = with_date_partition(incoming, time_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _merge(spark, path, incoming, keys, order)
    finally:
        incoming.unpersist()


def _merge(spark: SparkSession, path: str, incoming: DataFrame, keys: list[str], order: list[Column] | None) -> int:
    # The set of touched dates is bounded by the calendar span of the input.
    dates = [r[0] for r in incoming.select(DATE_PARTITION).distinct().collect()]
    if not dates:
        return 0
    stored = read_stored(spark, path)
    if stored is None:
        write_table(incoming, path)
        return len(dates)
    touched = stored.where(F.col(DATE_PARTITION).isin(dates))
    if order is None:
        kept = touched.join(incoming.select(*keys), on=keys, how="left_anti")
        merged = kept.unionByName(incoming, allowMissingColumns=True)
    else:
        both = touched.unionByName(incoming, allowMissingColumns=True)
        values = [c for c in both.columns if c not in keys]
        merged = both.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.struct(*order)).alias("__kept")).select(*keys, "__kept.*")
    for f in stored.schema.fields:
        if f.name not in merged.columns:
            merged = merged.withColumn(f.name, F.lit(None).cast(f.dataType))
    # One staging folder per table, overwritten by each upsert, so staged copies never pile up.
    staging = f"{path.rstrip('/')}_staging"
    write_table(merged, staging)
    # Staged files hold one date each, so they are copied without another shuffle.
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DATE_PARTITION).parquet(path))
    return len(dates)


def overwrite_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace a small per-station snapshot table and return it as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Add rows to a log or registry, which starts with them if there is none yet."""
    df.write.mode("append").parquet(path)


def append_run(df: DataFrame, path: str, run: str) -> DataFrame:
    """Add the rows of one run to a log that has a folder for each run; return them as stored, without reading others."""
    own = f"{path}/run={run}"
    df.write.parquet(own)
    return df.sparkSession.read.parquet(own)


def log_predictions(spark: SparkSession, batch: DataFrame, out_dir: str) -> DataFrame:
    """Append a forecast batch to the log and its alerting rows to the alert table.

    Returns the alert copies as stored in this run.
    """
    run = f"r{uuid.uuid4().hex}"  # a letter first, so that readers take it for text
    logged = append_run(batch, f"{out_dir}/prediction_log", run)
    alerts = logged.where(F.col("alert_level").isNotNull() & (F.col("alert_level") != "normal"))
    return append_run(alerts.select(KEY, TIME, "predicted_aqi_score", "alert_level", "created_at"), f"{out_dir}/alerts", run)
