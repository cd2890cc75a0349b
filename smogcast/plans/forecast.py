"""Recursive multi-step forecasts with a linear model or with trees.

A window cannot read its own output, so each station's steps are folded over a
short array: the future rows (at most 72) and the seed scores (at most 24).
Lag features are rebuilt from the running list of scores at every step.  With a
linear model the fold is Spark's ``aggregate`` in the JVM, one station per row.
With trees or several linear models, the stations of a batch take each step
together in NumPy.  Stations run in parallel across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.columns import HORIZON, KEY, LAGS, POLLUTANTS, TIME, WEATHER
from smogcast.functions.scale import finite_or_null
from smogcast.operators.asof import asof_nearest
from smogcast.operators.hourly import latest_per_key
from smogcast.operators.profile import top_n
from smogcast.operators.quality import recent_values
from smogcast.plans.features import WEATHER_TOLERANCE_SECONDS, with_calendar
from smogcast.plans.registry import LinearModel
from smogcast.plans.trees import TreeEnsemble
from smogcast.sources import payloads as pl

MAX_HORIZON = 72
SEED_HISTORY_ROWS, SEED_ROWS = 48, 24
DEFAULT_SEED = 100.0
FORECAST_FEED = "air_pollution/forecast"
#: Scores of all models that are folded together.
FOLDED_SCORES = 1 << 20


def clamp_horizon(h: int | None) -> int:
    return MAX_HORIZON if h is None else max(1, min(MAX_HORIZON, int(h)))


def horizon_rows(payloads: DataFrame, stations: DataFrame, horizon: int | None = None) -> DataFrame:
    """The first ``h`` hours of each station's newest usable pollution forecast, numbered from 1.

    The newest response (latest landing, then fetch id) with at least one
    item is used; repeated hours keep their earliest item.
    """
    h = clamp_horizon(horizon)
    parsed = pl.parse_pollution(payloads.where(F.col("feed") == FORECAST_FEED), stations)
    # Ranked this way each task passes on only the newest response that it has seen.
    newest = Window.partitionBy(KEY).orderBy(F.col("landed_at").desc(), F.col("fetch_id").desc())
    rows = parsed.withColumn("__rank", F.rank().over(newest)).where(F.col("__rank") == 1)
    rows = latest_per_key(rows, [KEY, TIME], [-F.col("item_index")], ["item_index", "ow_aqi", *POLLUTANTS])
    return top_n(rows, [KEY], [F.col(TIME).asc()], h, rank_col=HORIZON)


def forecast_weather(payloads: DataFrame) -> DataFrame:
    """Forecast weather reduced to one row per station and instant (latest landing wins)."""
    items = pl.parse_forecast_weather(payloads)
    order = [F.col("landed_at"), F.col("fetch_id"), -F.col("item_index")]
    return latest_per_key(items, [KEY, TIME], order, WEATHER)


def future_inputs(payloads: DataFrame, stations: DataFrame, horizon: int | None = None) -> DataFrame:
    """Future rows with pollutants, nearest forecast weather and local calendar parts."""
    rows = horizon_rows(payloads, stations, horizon)
    rows = asof_nearest(rows, forecast_weather(payloads), KEY, TIME, WEATHER, WEATHER_TOLERANCE_SECONDS,
                        right_time_name="weather_time").drop("weather_time")
    return with_calendar(rows, stations)


def seeds(hourly: DataFrame) -> DataFrame:
    """Per station the non-null scores among its last 48 rows, last 24 kept, oldest first."""
    v = recent_values(hourly, SEED_HISTORY_ROWS, SEED_ROWS)
    agg = v.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct(TIME, "aqi_score"))).alias("__s"))
    return agg.select(KEY, F.transform("__s", lambda s: s["aqi_score"]).alias("seed"))


def _mean_last(v: Column, n: int) -> Column:
    tail = F.slice(v, F.greatest(F.size(v) - (n - 1), F.lit(1)), n)
    return F.aggregate(tail, F.lit(0.0), lambda a, x: a + x) / F.size(tail)


def static_part(model: LinearModel, columns: list[str]) -> Column:
    """Intercept plus the contribution of every input that does not depend on earlier steps."""
    dynamic = set(LAGS) | {HORIZON}
    expr = F.lit(float(model.intercept))
    for f, w in model.weights.items():
        if f in dynamic:
            continue
        value = F.coalesce(finite_or_null(F.col(f)), F.lit(0.0)) if f in columns else F.lit(0.0)
        expr = expr + F.lit(float(w)) * value
    return expr


def _start() -> Column:
    """The scores that a forecast starts from: the seed or, without one, the default."""
    start = F.coalesce(F.col("seed"), F.array(F.lit(DEFAULT_SEED)))
    return F.when(F.size(start) > 0, start).otherwise(F.array(F.lit(DEFAULT_SEED)))


def recursive_forecast(future: DataFrame, seed: DataFrame, model: LinearModel) -> DataFrame:
    """Fold each station's future rows in horizon order, feeding predictions back as lags."""
    w = {f: float(model.weights.get(f, 0.0)) for f in [*LAGS, HORIZON]}
    steps = future.select(KEY, F.struct(F.col(HORIZON).cast("int").alias("k"), F.col(TIME).alias("t"),
                                        static_part(model, future.columns).alias("base")).alias("step"))
    per_station = steps.groupBy(KEY).agg(F.sort_array(F.collect_list("step")).alias("steps"))
    df = per_station.join(seed, on=KEY, how="left")
    start = _start()
    out_type = "array<struct<k:int,t:timestamp,p:double>>"
    init = F.struct(start.alias("v"), F.array().cast(out_type).alias("out"))

    def step(acc, s):
        v = acc["v"]
        n = F.size(v)
        last = F.element_at(v, -1)
        change = F.when(n > 1, last - F.element_at(v, -2)).otherwise(F.lit(0.0))
        raw = (s["base"] + F.lit(w["aqi_lag_1h"]) * last + F.lit(w["aqi_rolling_3h"]) * _mean_last(v, 3)
               + F.lit(w["aqi_rolling_24h"]) * _mean_last(v, 24) + F.lit(w["aqi_change_rate"]) * change
               + F.lit(w[HORIZON]) * s["k"].cast("double"))
        p = F.least(F.greatest(raw, F.lit(0.0)), F.lit(500.0))
        item = F.struct(s["k"].alias("k"), s["t"].alias("t"), p.alias("p"))
        return F.struct(F.concat(v, F.array(p)).alias("v"), F.concat(acc["out"], F.array(item)).alias("out"))

    folded = df.select(KEY, F.aggregate("steps", init, step)["out"].alias("out"))
    return folded.select(KEY, F.explode("out").alias("o")).select(
        KEY, F.col("o.t").alias(TIME), F.col("o.k").alias(HORIZON), F.col("o.p").alias("predicted_aqi_score"))


def _step_lags(scores: np.ndarray) -> dict[str, np.ndarray]:
    """Lag features that the last ``SEED_ROWS`` scores give, oldest first; NaN stands where there is none yet."""
    last, before = scores[:, -1], scores[:, -2]
    return {
        "aqi_lag_1h": last,
        "aqi_rolling_3h": np.nanmean(scores[:, -3:], axis=1),
        "aqi_rolling_24h": np.nanmean(scores, axis=1),
        "aqi_change_rate": np.where(np.isnan(before), 0.0, last - before),
    }


def recursive_forecasts(future: DataFrame, seed: DataFrame, models: list[LinearModel]) -> DataFrame:
    """The forecasts of :func:`recursive_forecast` with several linear models at once.

    ``predicted_aqi_scores`` holds a step's score by each model, in their order.
    """
    bases = F.array(*[static_part(model, future.columns) for model in models])
    step = F.struct(F.col(HORIZON).cast("int").alias("k"), F.col(TIME).alias("t"), bases.alias("bases"))
    steps = future.select(KEY, step.alias("step")).groupBy(KEY).agg(F.sort_array(F.collect_list("step")).alias("steps"))
    rows = steps.join(seed, KEY, "left").withColumn("start", _start()).select(
        KEY, F.slice("start", F.greatest(F.size("start") - (SEED_ROWS - 1), F.lit(1)), SEED_ROWS).alias("start"),
        F.transform("steps", lambda s: s["k"]).alias("k"), F.transform("steps", lambda s: F.unix_micros(s["t"])).alias("t"),
        F.flatten(F.transform("steps", lambda s: s["bases"])).alias("bases"))
    count = len(models)
    weights = {f: np.array([float(model.weights.get(f, 0.0)) for model in models]) for f in [*LAGS, HORIZON]}
    size = max(1, FOLDED_SCORES // (count * (SEED_ROWS + MAX_HORIZON)))

    def fold(part: pa.RecordBatch) -> pa.RecordBatch:
        known, hours = (pc.list_value_length(part.column(c)).to_numpy() for c in ("start", "k"))
        start, k, t, base = (part.column(c).flatten() for c in ("start", "k", "t", "bases"))
        most = hours.max(initial=0)
        taken = np.arange(most) < hours[:, None]
        fixed = np.zeros((len(hours), most, count))
        fixed[taken] = base.to_numpy().reshape(-1, count) + weights[HORIZON] * k.to_numpy()[:, None]
        scores = np.full((len(hours), SEED_ROWS + most, count), np.nan)
        scores[:, :SEED_ROWS][np.arange(SEED_ROWS) >= SEED_ROWS - known[:, None]] = start.to_numpy()[:, None]
        for at in range(most):
            raw = fixed[:, at] + sum(weights[f] * lag for f, lag in _step_lags(scores[:, at : at + SEED_ROWS]).items())
            # Spark orders NaN above all numbers, so it becomes the highest score.
            scores[:, SEED_ROWS + at] = np.nan_to_num(np.clip(raw, 0.0, 500.0), nan=500.0)
        found = scores[:, SEED_ROWS:][taken]
        found = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * count, pa.int32()), pa.array(found.ravel()))
        return pa.RecordBatch.from_arrays([part.column(KEY).take(pa.array(np.repeat(np.arange(len(hours)), hours))), t, k, found], names=[KEY, "t", "k", "p"])

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), size):
                yield fold(batch.slice(low, size))

    found = rows.mapInArrow(forecast, f"{KEY} {future.schema[KEY].dataType.simpleString()}, t long, k int, p array<double>")
    return found.select(KEY, F.timestamp_micros("t").alias(TIME), F.col("k").alias(HORIZON), F.col("p").alias("predicted_aqi_scores"))


def recursive_tree_forecast(future: DataFrame, seed: DataFrame, model: TreeEnsemble) -> DataFrame:
    """The recursive forecast of :func:`recursive_forecast` with a forest or boosted trees."""
    fixed = [f for f in model.features if f not in (*LAGS, HORIZON)]
    inputs = [F.coalesce(finite_or_null(f), F.lit(0.0)).cast("double") if f in future.columns else F.lit(0.0) for f in fixed]
    step = F.struct(F.col(HORIZON).cast("int").alias("k"), F.col(TIME).alias("t"), F.array(*inputs).cast("array<double>").alias("x"))
    steps = future.select(KEY, step.alias("step")).groupBy(KEY).agg(F.sort_array(F.collect_list("step")).alias("steps"))
    rows = steps.join(seed, KEY, "left").select(
        KEY, "seed", F.transform("steps", lambda s: s["x"]).alias("x"), F.transform("steps", lambda s: F.unix_micros(s["t"])).alias("t"))

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hours = batch["x"].map(len).to_numpy()
            scores = np.full((len(batch), SEED_ROWS + hours.max(initial=0)), np.nan)
            for row, values in enumerate(batch["seed"]):
                known = [DEFAULT_SEED] if values is None or not len(values) else values
                scores[row, SEED_ROWS - len(known) : SEED_ROWS] = known
            for k in range(hours.max(initial=0)):
                open_ = np.flatnonzero(hours > k)
                known = {**_step_lags(scores[open_, k : k + SEED_ROWS]), HORIZON: np.full(len(open_), k + 1.0)}
                own = np.array([batch["x"].iloc[row][k] for row in open_], dtype=float).reshape(len(open_), len(fixed))
                known.update(zip(fixed, own.T))
                scores[open_, SEED_ROWS + k] = np.clip(model.predict(np.column_stack([known[f] for f in model.features])), 0.0, 500.0)
            out = [scores[row, SEED_ROWS : SEED_ROWS + n] for row, n in enumerate(hours)]
            yield pd.DataFrame({KEY: batch[KEY], "p": out, "t": batch["t"]})

    found = rows.mapInPandas(forecast, f"{KEY} {future.schema[KEY].dataType.simpleString()}, p array<double>, t array<long>")
    found = found.select(KEY, F.posexplode(F.arrays_zip("t", "p")).alias("at", "o"))
    return found.select(KEY, F.timestamp_micros("o.t").alias(TIME), (F.col("at") + 1).cast("int").alias(HORIZON),
                        F.col("o.p").alias("predicted_aqi_score"))
