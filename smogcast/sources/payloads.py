"""Landed provider responses: validation, quarantine and flattening.

Bodies are parsed once into Spark's VARIANT type, which keeps each JSON leaf's
own type.  That is what lets a number sent as text (``"12.50"``) be read while
``true``, objects or ``"NaN"`` are rejected, with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.columns import KEY, POLLUTANTS, TIME, WEATHER
from smogcast.functions.scale import finite_or_null, score_readings

POLLUTION_FEEDS = ["air_pollution", "air_pollution/forecast", "air_pollution/history"]
CURRENT_WEATHER_FEED = "weather"
FORECAST_WEATHER_FEED = "forecast"

# JSON paths of the seven weather measurements inside a weather object.
WEATHER_PATHS = {
    "temp": "$.main.temp", "feels_like": "$.main.feels_like", "pressure": "$.main.pressure",
    "humidity": "$.main.humidity", "wind_speed": "$.wind.speed", "wind_deg": "$.wind.deg",
    "clouds": "$.clouds.all",
}


def with_parsed(df: DataFrame, name: str, body: Column) -> DataFrame:
    """Add the parsed ``body``, NULL unless the whole text is one JSON value.

    The parser stops behind the first value it reads.  So it reads an array of
    the body and an end mark; the mark comes second only if nothing follows or
    cuts short the body's own value.  Of a repeated key the last value counts.
    """
    df = df.withColumn(name, F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"__end"]'))))
    whole = F.try_variant_get(name, "$[1]", "string") == "__end"
    return df.withColumn(name, F.when(whole, F.try_variant_get(name, "$[0]", "variant")))


def whole_number(value: Column, least: int, most: int, kind: str) -> Column:
    """The number without its fraction, or NULL when it lies outside the range."""
    return F.when(value.between(float(least), float(most)), value.cast(kind))


def epoch_seconds(value: Column) -> Column:
    """Epoch seconds of the years 1 to 9999; anything else is unreadable."""
    return whole_number(value, -62_135_596_800, 253_402_300_799, "long")


def validate(payloads: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing check) and ``valid``.

    'status' for a non-200 status, 'empty' for a null or blank body,
    'malformed' when the body is not JSON, 'not_object' when it is JSON but
    not an object.  An object without data is valid.
    """
    return _checked(payloads).drop(PARSED)


PARSED = "__json"


def _checked(payloads: DataFrame) -> DataFrame:
    """Validation that keeps the parsed body (column ``__json``) so it is parsed only once."""
    body = F.col("body")
    df = with_parsed(payloads, PARSED, F.when(F.col("http_status") == 200, body))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("status"))
        .when(body.isNull() | body.rlike(r"^\s*$"), F.lit("empty"))
        .when(F.col(PARSED).isNull(), F.lit("malformed"))
        .when(~body.rlike(r"^\s*\{"), F.lit("not_object"))
    )
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


# A leaf's JSON text is usable when it is a JSON number, or a JSON string that
# holds a decimal number once blanks around it are removed.
_USABLE_JSON = r'^(-?[0-9][0-9.eE+-]*|" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *")$'


def leaf_raw_number(leaf: Column) -> Column:
    """The leaf as a double when its JSON text is usable (may still be infinite)."""
    return F.when(F.to_json(leaf).rlike(_USABLE_JSON), F.try_variant_get(leaf, "$", "double"))


def leaf_number(leaf: Column) -> Column:
    """A JSON number, or a JSON string holding a decimal number after trimming blanks; else NULL.

    The leaf's JSON text decides (so ``true``, objects, ``"1.5d"`` or ``"NaN"``
    are rejected), then the typed read converts it; infinities become NULL.
    """
    return finite_or_null(leaf_raw_number(leaf))


def read_leaves(df: DataFrame, keep: list[str], leaves: dict[str, Column]) -> DataFrame:
    """Read named leaves by the numeric rule in three projections (leaf, raw double, finite).

    Each step reuses its inputs, so the optimizer keeps the steps apart and the
    JSON text check and typed read run once per leaf.
    """
    step = df.select(*keep, *[leaf.alias(f"__l_{name}") for name, leaf in leaves.items()])
    step = step.select(*keep, *[leaf_raw_number(F.col(f"__l_{name}")).alias(f"__r_{name}") for name in leaves])
    return step.select(*keep, *[finite_or_null(f"__r_{name}").alias(name) for name in leaves])


def leaf_is_text(leaf: Column) -> Column:
    """Whether the leaf is a JSON string."""
    return F.coalesce(F.to_json(leaf).startswith('"'), F.lit(False))


def list_items(v: Column) -> Column:
    """The ``list`` array of a parsed body as an array of variants (NULL when absent)."""
    return F.try_variant_get(v, "$.list", "array<variant>")


def valid_feed(payloads: DataFrame, feeds: list[str]) -> DataFrame:
    """Responses of the given feeds with their parsed body in ``__json``, NULL for invalid ones.

    Invalid rows stay for now: a filter on validity would be moved below the
    parser with a second copy of it.  :func:`exploded` drops them.
    """
    checked = _checked(payloads.where(F.col("feed").isin(feeds)))
    return checked.withColumn(PARSED, F.when(F.col("valid"), F.col(PARSED)))


def exploded(df: DataFrame, keep: list[str], items: Column) -> DataFrame:
    """One row per element of ``items``, numbered from 0 in ``item_index``; rows without any are dropped.

    They are dropped behind the generator, which keeps ``items`` from being computed twice.
    """
    out = df.select(*keep, F.posexplode_outer(items).alias("item_index", "item")).where(F.col("item_index").isNotNull())
    return out.withColumn("item_index", F.col("item_index").cast("int"))


def pollution_items(payloads: DataFrame) -> DataFrame:
    """One row per list item of valid pollution responses, with the raw item as a variant."""
    return exploded(valid_feed(payloads, POLLUTION_FEEDS), ["fetch_id", KEY, "feed", "landed_at", "requested_at"], list_items(F.col(PARSED)))


def parse_pollution(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """One scored reading per list item of valid pollution responses.

    Items without a numeric ``dt`` are dropped.  Absent components are NULL,
    an absent or unreadable provider level is 0.  City and coordinates come
    from the station registry.
    """
    items = pollution_items(payloads)
    paths = ["$.dt", "$.main.aqi", *[f"$.components.{p}" for p in POLLUTANTS]]
    keep = ["fetch_id", "item_index", KEY, "feed", "landed_at"]
    nums = read_leaves(items, keep, {f"__v{i}": F.try_variant_get("item", path, "variant")
                                     for i, path in enumerate(paths)})
    dt = F.col("__v0")
    rows = nums.select(
        "fetch_id", "item_index", KEY, "feed", "landed_at",
        epoch_seconds(dt).alias("unix_ts"),
        F.coalesce(whole_number(F.col("__v1"), -(2**31), 2**31 - 1, "int"), F.lit(0)).alias("ow_aqi"),
        *[F.col(f"__v{i + 2}").alias(p) for i, p in enumerate(POLLUTANTS)],
    ).where(F.col("unix_ts").isNotNull())
    rows = rows.withColumn(TIME, F.timestamp_seconds("unix_ts"))
    rows = score_readings(rows)
    places = stations.select(KEY, "city", "lat", "lon")
    return rows.join(places, on=KEY, how="left")


PARSED_POLLUTION_COLUMNS = [
    "fetch_id", "item_index", KEY, "city", "lat", "lon", TIME, "unix_ts", "ow_aqi", *POLLUTANTS,
    "aqi_score", "aqi_category", "primary_pollutant",
]


def coerce_components(payloads: DataFrame) -> DataFrame:
    """Every pollutant leaf of pollution responses read as a number, with its JSON type."""
    rows = with_parsed(payloads.where(F.col("feed").startswith("air_pollution")), "v", F.col("body"))
    rows = rows.select("fetch_id", "v", "body")
    rows = rows.where(F.col("v").isNotNull() & F.col("body").rlike(r"^\s*\{"))
    items = rows.select("fetch_id", F.posexplode(list_items(F.col("v"))).alias("item_index", "item"))
    comps = items.select(
        "fetch_id", F.col("item_index").cast("int").alias("item_index"),
        F.explode(F.try_variant_get("item", "$.components", "map<string,variant>")).alias("pollutant", "leaf"),
    ).where(F.col("pollutant").isin(POLLUTANTS))
    return comps.select("fetch_id", "item_index", "pollutant", leaf_number(F.col("leaf")).alias("value"),
                        leaf_is_text(F.col("leaf")).alias("was_text"))


def _weather_leaves(obj: Column) -> dict[str, Column]:
    leaves = {"__dt": F.try_variant_get(obj, "$.dt", "variant")}
    leaves.update({name: F.try_variant_get(obj, path, "variant") for name, path in WEATHER_PATHS.items()})
    return leaves


def parse_current_weather(payloads: DataFrame) -> DataFrame:
    """One weather row per valid, non-empty current-weather response.

    The time is ``dt`` or, when that is absent or unreadable, ``requested_at``.
    """
    keep = ["fetch_id", KEY, "landed_at", "requested_at"]
    filled = F.when(F.col(PARSED).isNotNull() & ~F.col("body").rlike(r"^\s*\{\s*\}\s*$"), F.array(PARSED))
    out = read_leaves(exploded(valid_feed(payloads, [CURRENT_WEATHER_FEED]), keep, filled), keep, _weather_leaves(F.col("item")))
    dt = F.col("__dt")
    return out.select(
        "fetch_id", KEY, "landed_at",
        F.coalesce(F.timestamp_seconds(epoch_seconds(dt)), F.col("requested_at")).alias(TIME),
        *WEATHER,
    )


def parse_forecast_weather(payloads: DataFrame) -> DataFrame:
    """One weather row per item of valid weather forecasts; items without a numeric dt are dropped."""
    items = exploded(valid_feed(payloads, [FORECAST_WEATHER_FEED]), ["fetch_id", KEY, "landed_at"], list_items(F.col(PARSED)))
    out = read_leaves(items, ["fetch_id", "item_index", KEY, "landed_at"], _weather_leaves(F.col("item")))
    dt = F.col("__dt")
    out = out.select("fetch_id", "item_index", KEY, "landed_at",
                     F.timestamp_seconds(epoch_seconds(dt)).alias(TIME), *WEATHER)
    return out.where(F.col(TIME).isNotNull())

