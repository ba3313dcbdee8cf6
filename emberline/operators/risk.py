"""The fire-risk index: weather joined to fire summaries, min-max normalised over
all history, weighted and rounded.

Normalisation bounds are one global aggregate: a single row, joined to every
county-day row by broadcast, instead of a window over all rows (which would
funnel every row through one partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline import config, schemas


def weather_fire_join(distinct_weather: DataFrame, fires: DataFrame) -> DataFrame:
    """Every distinct weather row with its county-day fire summary, or NULLs.

    NULL geoid or date never matches; fire summaries without weather are dropped.
    """
    joined = distinct_weather.join(
        fires.select("geoid", "date", "num_fires", "avg_bright", "avg_frp"),
        ["geoid", "date"],
        "left",
    )
    return joined.select(schemas.COMBINED_NAMES)


def _feature_value(column: str, null_as_zero: bool):
    c = F.col(column)
    return F.coalesce(c, F.lit(0)) if null_as_zero else c


def feature_ranges(combined: DataFrame, features=config.RISK_FEATURES) -> DataFrame:
    """One row: the global min_ and max_ of each scored feature over all rows
    (fire features with NULL counted as 0)."""
    mins = [F.min(_feature_value(col, z)).alias(f"min_{col}") for col, _, _, z in features]
    maxs = [F.max(_feature_value(col, z)).alias(f"max_{col}") for col, _, _, z in features]
    return combined.agg(*mins, *maxs)


def normalized_features(combined: DataFrame, ranges: DataFrame, features=config.RISK_FEATURES) -> DataFrame:
    """Each row with every feature scaled to its place between the global bounds.

    NULL when the value is NULL or the feature is constant over all history.
    """
    return scale_with_bounds(combined.crossJoin(F.broadcast(ranges)), features)


def scale_with_bounds(rows: DataFrame, features=config.RISK_FEATURES) -> DataFrame:
    """Scale rows that carry their bounds as ``min_<feature>`` and ``max_<feature>`` columns."""
    scaled = []
    for col, name, _, null_as_zero in features:
        x = _feature_value(col, null_as_zero).cast("double")
        lo = F.col(f"min_{col}").cast("double")
        hi = F.col(f"max_{col}").cast("double")
        scaled.append(F.try_divide(x - lo, hi - lo).alias(name))
    return rows.select(*schemas.COMBINED_NAMES, *scaled)


def score(normalized: DataFrame, features=config.RISK_FEATURES) -> DataFrame:
    """The report: 11 columns plus ``risk_index``, the weighted sum rounded to 4 places.

    NULL when the county-day has no fire summary or any scaled feature is NULL.
    """
    total = None
    for _, name, weight, _ in features:
        term = F.lit(abs(weight)) * F.col(name)
        if total is None:
            total = term if weight >= 0 else -term
        else:
            total = total + term if weight >= 0 else total - term
    no_fires = F.col("num_fires").isNull() | F.col("avg_bright").isNull() | F.col("avg_frp").isNull()
    risk = F.when(no_fires, F.lit(None).cast("double")).otherwise(F.round(total, 4))
    return normalized.select(*schemas.COMBINED_NAMES, risk.alias("risk_index"))


def risk_report(combined: DataFrame, features=config.RISK_FEATURES) -> DataFrame:
    """Score every weather_fire_join row against the bounds of all of ``combined``."""
    return score(normalized_features(combined, feature_ranges(combined, features), features), features)
