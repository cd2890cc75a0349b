"""The air-quality index as Spark column expressions.

Everything here builds a ``Column``; nothing runs per row in Python, so scoring
stays inside whole-stage code generation.  A NaN input is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogcast.columns import SCORED_POLLUTANTS

# Index bands (c_lo, c_hi, i_lo, i_hi), both concentration ends inclusive.
# pm2_5 and pm10 in µg/m³, o3 and co in ppm, no2 and so2 in ppb.
BREAKPOINTS = {
    "pm2_5": [
        (0.0, 9.0, 0, 50), (9.1, 35.4, 51, 100), (35.5, 55.4, 101, 150),
        (55.5, 125.4, 151, 200), (125.5, 225.4, 201, 300), (225.5, 325.4, 301, 500),
    ],
    "pm10": [
        (0.0, 54.0, 0, 50), (55.0, 154.0, 51, 100), (155.0, 254.0, 101, 150),
        (255.0, 354.0, 151, 200), (355.0, 424.0, 201, 300), (425.0, 604.0, 301, 500),
    ],
    "o3": [
        (0.000, 0.054, 0, 50), (0.055, 0.070, 51, 100), (0.071, 0.085, 101, 150),
        (0.086, 0.105, 151, 200), (0.106, 0.200, 201, 300),
    ],
    "co": [
        (0.0, 4.4, 0, 50), (4.5, 9.4, 51, 100), (9.5, 12.4, 101, 150), (12.5, 15.4, 151, 200),
        (15.5, 30.4, 201, 300), (30.5, 40.4, 301, 400), (40.5, 50.4, 401, 500),
    ],
    "no2": [
        (0.0, 53.0, 0, 50), (54.0, 100.0, 51, 100), (101.0, 360.0, 101, 150),
        (361.0, 649.0, 151, 200), (650.0, 1249.0, 201, 300), (1250.0, 1649.0, 301, 400),
        (1650.0, 2049.0, 401, 500),
    ],
    "so2": [
        (0.0, 35.0, 0, 50), (36.0, 75.0, 51, 100), (76.0, 185.0, 101, 150),
        (186.0, 304.0, 151, 200), (305.0, 604.0, 201, 300), (605.0, 804.0, 301, 400),
        (805.0, 1004.0, 401, 500),
    ],
}

# Molecular weights (g/mol) for converting µg/m³ of a gas to ppb at 25 °C.
MOLECULAR_WEIGHT = {"o3": 48.00, "co": 28.01, "no2": 46.0055, "so2": 64.066}
MOLAR_VOLUME = 24.45

# Provider level 1-5 to the index score used when no sub-index exists.
PROVIDER_LEVEL_SCORE = {1: 25.0, 2: 75.0, 3: 125.0, 4: 175.0, 5: 250.0}

# Index level 1-6: upper score bound, category name, display colour.
LEVEL_UPPER = [50, 100, 150, 200, 300]
CATEGORIES = [
    "Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy", "Very Unhealthy", "Hazardous",
]
COLOURS = ["#2e7d32", "#f9a825", "#ef6c00", "#c62828", "#6a1b9a", "#7f1d1d"]

# Alert classes by lower score bound, most severe first.
ALERT_THRESHOLDS = [
    (301, "hazardous"), (201, "very_unhealthy"), (151, "unhealthy"), (101, "sensitive_groups"),
]
# Alert class: severity rank and message.
ALERT_SEVERITY = {
    "sensitive_groups": (1, "Sensitive group alert"),
    "unhealthy": (2, "Health alert"),
    "very_unhealthy": (3, "Serious health alert"),
    "hazardous": (4, "Emergency hazardous alert"),
}
NO_ALERT = (0, "No alert")


def clean_double(c: Column | str) -> Column:
    """A double with NaN turned into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("double")
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column | str) -> Column:
    """A double with NaN and ±infinity turned into NULL."""
    c = clean_double(c)
    return F.when(F.abs(c) != F.lit(float("inf")), c)


def to_ppb(value: Column, pollutant: str) -> Column:
    return value * F.lit(MOLAR_VOLUME) / F.lit(MOLECULAR_WEIGHT[pollutant])


def to_ppm(value: Column, pollutant: str) -> Column:
    return to_ppb(value, pollutant) / F.lit(1000.0)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _dbl(x: float) -> str:
    """A SQL double literal with exactly the binary value of ``x``."""
    return f"{float(x)!r}D"


def _band_input_sql(pollutant: str, name: str) -> str:
    v = f"CASE WHEN isnan(CAST({_q(name)} AS DOUBLE)) THEN NULL ELSE CAST({_q(name)} AS DOUBLE) END"
    if pollutant in ("o3", "co", "no2", "so2"):
        v = f"(({v}) * {_dbl(MOLAR_VOLUME)} / {_dbl(MOLECULAR_WEIGHT[pollutant])})"
        if pollutant in ("o3", "co"):
            v = f"({v} / {_dbl(1000.0)})"
    return v


def _band_index_sql(pollutant: str, c: str) -> str:
    branches = []
    for c_lo, c_hi, i_lo, i_hi in BREAKPOINTS[pollutant]:
        slope = f"(({_dbl(i_hi)} - {_dbl(i_lo)}) / ({_dbl(c_hi)} - {_dbl(c_lo)}))"
        branches.append(f"WHEN {c} >= {_dbl(c_lo)} AND {c} <= {_dbl(c_hi)} "
                        f"THEN least(greatest({slope} * ({c} - {_dbl(c_lo)}) + {_dbl(i_lo)}, 0.0D), 500.0D)")
    return "CASE " + " ".join(branches) + " END"


def sub_index(pollutant: str, value: str) -> Column:
    """Piecewise-linear sub-index of column ``value``, clamped to 0..500.

    NULL outside every band: missing, NaN, negative, between two bands or
    above the top band.  Built as one SQL expression so the optimizer sees a
    single CASE.
    """
    return F.expr(_band_index_sql(pollutant, f"({_band_input_sql(pollutant, value)})"))


def _band_index(pollutant: str, band_col: str) -> Column:
    """Sub-index of a column already in the unit of the pollutant's bands."""
    return F.expr(_band_index_sql(pollutant, _q(band_col)))


def band_index_to_top(pollutant: str, band_col: str) -> Column:
    """Like :func:`sub_index` of a value already in band units, with the last band's upper index above it."""
    _, most, _, top = BREAKPOINTS[pollutant][-1]
    return F.when(F.col(band_col) > most, F.lit(float(top))).otherwise(_band_index(pollutant, band_col))


def sub_index_columns(prefix: str = "sub_") -> dict[str, Column]:
    return {f"{prefix}{p}": sub_index(p, p) for p in SCORED_POLLUTANTS}


def component_score(subs: list[Column]) -> Column:
    """Largest sub-index rounded half to even; NULL without any sub-index."""
    top = subs[0] if len(subs) == 1 else F.greatest(*subs)
    return F.bround(top, 0)


def primary_pollutant(subs: dict[str, str]) -> Column:
    """Name of the largest unrounded sub-index; ties go to the earlier scored pollutant.

    ``subs`` maps each scored pollutant to the column holding its sub-index.
    """
    top = "greatest(" + ", ".join(_q(subs[p]) for p in SCORED_POLLUTANTS) + ")"
    branches = " ".join(f"WHEN {_q(subs[p])} = {top} THEN '{p}'" for p in SCORED_POLLUTANTS)
    return F.expr(f"CASE {branches} ELSE 'unknown' END")


def provider_level_score(level: Column | str) -> Column:
    """Score for a provider level; any level other than 1-5 gives 0."""
    if isinstance(level, str):
        branches = " ".join(f"WHEN {k} THEN {_dbl(v)}" for k, v in PROVIDER_LEVEL_SCORE.items())
        return F.expr(f"CASE CAST({_q(level)} AS INT) {branches} ELSE 0.0D END")
    level = F.col(level) if isinstance(level, str) else level
    mapping = F.create_map(*[x for k, v in PROVIDER_LEVEL_SCORE.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, level.cast("int")), F.lit(0.0))


def final_score(component: Column, level: Column | str) -> Column:
    return F.coalesce(component, provider_level_score(level))


def _score_sql(name: str) -> str:
    return f"CAST({_q(name)} AS DOUBLE)"


def _level_sql(name: str, values: list) -> str:
    """CASE over the level bands of a score column, yielding ``values[level - 1]`` (SQL literals)."""
    s = _score_sql(name)
    branches = " ".join(f"WHEN {s} <= {_dbl(u)} THEN {v}" for u, v in zip(LEVEL_UPPER, values))
    return f"CASE WHEN {s} IS NULL OR isnan({s}) THEN NULL {branches} ELSE {values[-1]} END"


def _sql_text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def score_level(score: Column | str) -> Column:
    """Index level 1-6 of a score; NULL for NULL or NaN."""
    if isinstance(score, str):
        return F.expr(_level_sql(score, [str(i) for i in range(1, 7)]))
    s = clean_double(score)
    expr = None
    for i, upper in enumerate(LEVEL_UPPER, start=1):
        cond = s <= F.lit(float(upper))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(s.isNotNull(), expr.otherwise(F.lit(6)))


def lookup(index: Column, values: list, start: int = 1) -> Column:
    """The value at ``index`` (counting from ``start``) as a CASE chain; NULL when out of range."""
    expr = None
    for i, v in enumerate(values, start=start):
        cond = index == F.lit(i)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def level_category(level: Column) -> Column:
    return lookup(level, CATEGORIES)


def level_colour(level: Column) -> Column:
    return lookup(level, COLOURS)


def score_category(score: Column | str) -> Column:
    if isinstance(score, str):
        return F.expr(_level_sql(score, [_sql_text(c) for c in CATEGORIES]))
    return level_category(score_level(score))


def score_colour(score: str) -> Column:
    return F.expr(_level_sql(score, [_sql_text(c) for c in COLOURS]))


def category_level(category: Column) -> Column:
    """Level of a category name (exact text), NULL when unknown."""
    return F.array_position(F.array(*[F.lit(c) for c in CATEGORIES]), category).cast("int")


def alert_level(score: Column | str) -> Column:
    """Alert class of a score; 'normal' below 101, NULL for NULL or NaN."""
    if isinstance(score, str):
        sv = _score_sql(score)
        branches = " ".join(f"WHEN {sv} >= {_dbl(lo)} THEN {_sql_text(n)}" for lo, n in ALERT_THRESHOLDS)
        return F.expr(f"CASE WHEN {sv} IS NULL OR isnan({sv}) THEN NULL {branches} ELSE 'normal' END")
    s = clean_double(score)
    expr = None
    for lower, name in ALERT_THRESHOLDS:
        cond = s >= F.lit(float(lower))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(s.isNotNull(), expr.otherwise(F.lit("normal")))


def normalise_alert(text: Column | str) -> Column:
    """Trim, lower-case and turn inner blanks into underscores."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"\s+", "_")


def alert_severity(alert: Column) -> Column:
    mapping = F.create_map(*[x for k, (rank, _) in ALERT_SEVERITY.items() for x in (F.lit(k), F.lit(rank))])
    return F.coalesce(F.try_element_at(mapping, alert), F.lit(NO_ALERT[0]))


def alert_message(alert: Column) -> Column:
    mapping = F.create_map(*[x for k, (_, msg) in ALERT_SEVERITY.items() for x in (F.lit(k), F.lit(msg))])
    return F.coalesce(F.try_element_at(mapping, alert), F.lit(NO_ALERT[1]))


def clamp_score(score: Column | str) -> Column:
    """Clamp to 0..500 keeping NULL (a NaN becomes NULL, not 500)."""
    s = clean_double(score)
    return F.when(s.isNotNull(), F.least(F.greatest(s, F.lit(0.0)), F.lit(500.0)))


def score_readings(df, level_col: str = "ow_aqi"):
    """Add aqi_score, aqi_category and primary_pollutant computed from the pollutant columns.

    Band inputs, sub-indices and the final columns are projected in three
    steps.  Each step's inputs are reused many times, so the optimizer keeps
    them apart and every generated method stays small.
    """
    band = {p: f"__c_{p}" for p in SCORED_POLLUTANTS}
    sub = {p: f"__s_{p}" for p in SCORED_POLLUTANTS}
    out = df.withColumns({band[p]: F.expr(_band_input_sql(p, p)) for p in SCORED_POLLUTANTS})
    out = out.withColumns({sub[p]: _band_index(p, band[p]) for p in SCORED_POLLUTANTS})
    out = out.withColumns({
        "aqi_score": final_score(component_score([F.col(sub[p]) for p in SCORED_POLLUTANTS]), level_col),
        "primary_pollutant": primary_pollutant(sub),
    })
    out = out.withColumn("aqi_category", score_category("aqi_score"))
    return out.drop(*band.values(), *sub.values())
