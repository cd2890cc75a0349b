"""Repair of stored history: rescore, recompute lags and write back only changed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.columns import KEY, LAGS, POLLUTANTS, SCORED_POLLUTANTS, TIME
from smogcast.functions import scale
from smogcast.jobs.common import tables
from smogcast.operators.hourly import latest_per_key
from smogcast.operators.lags import lag_features
from smogcast.session import run_dir
from smogcast.sources import store

STORED_COLUMNS = ["ingested_at", "city", "lat", "lon", "unix_ts", "ow_aqi", "aqi_score", "aqi_category",
                  "primary_pollutant", *POLLUTANTS, *LAGS]
REPAIRED_COLUMNS = [KEY, TIME, "aqi_score", "aqi_category", "primary_pollutant", *LAGS]


def stored_rows(air: DataFrame) -> DataFrame:
    """One stored row per station and exact time: latest ingest, then the larger pollutants."""
    order = [F.col("ingested_at")] + [F.col(p) for p in ["pm2_5", "pm10", "o3", "co", "no2", "so2", "no", "nh3"]]
    order += [F.col("ow_aqi"), F.col("aqi_score")]
    return latest_per_key(air, [KEY, TIME], order, STORED_COLUMNS)


def _differs(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def rescored(stored: DataFrame, *keep: str) -> DataFrame:
    """Stored rows beside their new score, category, pollutant and lags, with change flags.

    The new score is the component score, else the stored score truncated
    toward zero, else NULL.  The columns ``keep`` stay as they are.
    """
    subs = {p: scale.sub_index(p, p) for p in SCORED_POLLUTANTS}
    df = stored.withColumns({f"__s_{p}": c for p, c in subs.items()})
    sub_cols = {p: F.col(f"__s_{p}") for p in SCORED_POLLUTANTS}
    comp = scale.component_score(list(sub_cols.values()))
    truncated = F.when(F.col("aqi_score").isNotNull(), F.signum("aqi_score") * F.floor(F.abs("aqi_score")))
    df = df.select(
        KEY, TIME, *keep, *[F.col(c).alias(f"old_{c}") for c in ["aqi_score", "aqi_category", "primary_pollutant", *LAGS]],
        F.coalesce(comp, truncated).alias("__new_score"),
        scale.primary_pollutant({p: f"__s_{p}" for p in SCORED_POLLUTANTS}).alias("__new_primary"),
    )
    df = df.withColumn("aqi_score", F.col("__new_score")).withColumn(
        "aqi_category", scale.score_category("__new_score")).withColumn("primary_pollutant", F.col("__new_primary"))
    df = lag_features(df, KEY, TIME)
    flags = {
        "score_changed": _differs(F.bround("old_aqi_score", 0), F.col("aqi_score")),
        "primary_changed": _differs(F.col("old_primary_pollutant"), F.col("primary_pollutant")),
        "category_changed": _differs(F.col("old_aqi_category"), F.col("aqi_category")),
        "lags_changed": F.lit(False),
    }
    for lag in LAGS:
        flags["lags_changed"] = flags["lags_changed"] | _differs(F.bround(f"old_{lag}", 8), F.bround(lag, 8))
    return df.withColumns(flags).drop("__new_score", "__new_primary")


def changed(rescored_rows: DataFrame) -> DataFrame:
    any_change = F.col("score_changed") | F.col("primary_changed") | F.col("category_changed") | F.col("lags_changed")
    return rescored_rows.where(any_change)


def changed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows a rescoring would change, with what changes."""
    rows = changed(rescored(stored_rows(tables(spark, base).air_history)))
    return rows.select(KEY, TIME, "score_changed", "primary_changed", "category_changed", "lags_changed")


def repair_table(spark: SparkSession, path: str, changed_path: str | None = None) -> dict[str, int]:
    """Rescore the stored table at ``path`` in place, writing only changed rows; returns the counts.

    History is rescored once: the changed rows are stored at ``changed_path``, whole
    and with their flags, and serve the counts and the update.
    """
    stored = spark.read.parquet(path).drop(store.DATE_PARTITION)
    others = [c for c in stored.columns if c not in REPAIRED_COLUMNS]
    flags = ["score_changed", "primary_changed"]
    fixes = changed(rescored(stored, *others)).select(*REPAIRED_COLUMNS, *others, *flags)
    fixes = store.overwrite_snapshot(fixes, changed_path or f"{run_dir(spark, 'repair')}/changed")
    counts = fixes.agg(
        F.count(F.lit(1)).alias("rows_written"),
        F.count_if(F.col("score_changed")).alias("scores_corrected"),
        F.count_if(F.col("primary_changed")).alias("pollutants_corrected"),
    ).first().asDict()
    counts = {"rows": stored.count(), **counts}
    store.upsert(spark, path, fixes.drop(*flags), [KEY, TIME])
    return {k: int(v) for k, v in counts.items()}


def repair(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rescore stored history and write back the changed rows; returns those rows with new values.

    The stored table is first materialised (one row per station and time) in
    the run folder; the counts of rows, rows written, corrected scores and
    corrected pollutants go to a report table beside it.
    """
    t = tables(spark, base)
    out_dir = out_dir or run_dir(spark, "repair")
    path = f"{out_dir}/air_history"
    store.write_table(store.with_date_partition(stored_rows(t.air_history)), path)
    report = repair_table(spark, path, f"{out_dir}/changed")
    spark.createDataFrame([report]).write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/changed").select(*REPAIRED_COLUMNS)
