"""Replay the daily refresh as each day would have run it, with only the data landed by then.

For replay day D the refresh sees the loadable weather rows landed before the
end of D and the detections landed on run days up to D; it scores against
the bounds of exactly that input and publishes the rows dated D.

Recomputing a full refresh per day is quadratic in the history. Instead every
input contributes to the bounds over an interval of replay days:

* a distinct weather row, from the day it landed on;
* a county-day's fire summary, version by version: the summary changes only
  on the run days that bring a new detection for it (late rows included), and
  a county-day with weather but no fires yet counts as 0 until its first one.

Intervals are cut into aligned power-of-two blocks of days (at most two per
level), min/max are taken per block, and each day combines the one block per
level that holds it. Work is O(inputs x log days), and every grouping is by
block, county-day or day, never one group for everything.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline import config, schemas
from emberline.functions.sums import order_free_sums
from emberline.operators import detections as D
from emberline.operators import risk as R

_FIRE = ("num_fires", "avg_bright", "avg_frp")
_WEATHER = ("temp_max_f", "wind_gusts_max_mph", "sunshine_duration_s", "rain_sum_in", "temp_min_f")


def first_seen_detections(enriched: DataFrame, trusted=config.TRUSTED_CONFIDENCE) -> DataFrame:
    """Distinct qualified detections with a county, and the first run day that landed each."""
    return (
        enriched.where(
            D.is_trusted("confidence", trusted)
            & F.col("bright_ti4").isNotNull()
            & F.col("frp").isNotNull()
            & F.col("acq_date").isNotNull()
            & F.col("county_geoid").isNotNull()
        )
        .groupBy(
            F.col("county_geoid").alias("geoid"),
            F.col("acq_date").alias("date"),
            "bright_ti4",
            "confidence",
            "frp",
            "latitude",
            "longitude",
        )
        .agg(F.min("run_date").alias("first_run"))
    )


def fire_versions(keys: DataFrame) -> DataFrame:
    """Per county-day, its fire summary as of each run day that changed it, and the
    run day of the next change (NULL for the last)."""
    per_run = order_free_sums(keys, ["geoid", "date", "first_run"], ["bright_ti4", "frp"])
    w = Window.partitionBy("geoid", "date").orderBy("first_run")
    running = Window.partitionBy("geoid", "date").orderBy("first_run").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("n").over(running)
    return per_run.select(
        "geoid",
        "date",
        F.col("first_run").alias("since"),
        F.lead("first_run").over(w).alias("until"),
        n.alias("num_fires"),
        (F.sum("bright_ti4").over(running) / n).alias("avg_bright"),
        (F.sum("frp").over(running) / n).alias("avg_frp"),
    )


def _blocks(intervals: DataFrame, levels: int) -> DataFrame:
    """Cut ``[s, e)`` day intervals into their canonical aligned blocks ``(j, b)``."""
    size = F.expr("shiftleft(1L, j)")
    parent = F.expr("shiftleft(1L, j + 1)")
    lo = F.floor((F.col("s") + size - 1) / size).cast("long")
    hi = (F.floor(F.col("e") / size) - 1).cast("long")
    plo = F.floor((F.col("s") + parent - 1) / parent).cast("long")
    phi = (F.floor(F.col("e") / parent) - 1).cast("long")
    with_level = intervals.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    picked = with_level.withColumn("b", F.explode(F.array_distinct(F.array(lo, hi)))).where(
        (F.col("b") >= lo)
        & (F.col("b") <= hi)
        & ~((F.floor(F.col("b") / 2) >= plo) & (F.floor(F.col("b") / 2) <= phi))
    )
    return picked.drop("s", "e")


def landed_weather(loadable: DataFrame) -> DataFrame:
    """Distinct weather rows with the day each first landed."""
    return loadable.groupBy(*schemas.WEATHER_FILE_NAMES).agg(F.min(F.to_date("landed_at")).alias("landed_on"))


def replay_bounds(weather: DataFrame, versions: DataFrame, origin, last) -> DataFrame:
    """Per replay day ``day``: min_ and max_ of every scored feature over the input of that day."""
    n_days = (last - origin).days + 1
    levels = max(1, math.ceil(math.log2(n_days + 1)))
    end = F.lit(n_days).cast("long")

    def day_index(c):
        return F.datediff(c, F.lit(origin)).cast("long")

    active = weather.groupBy("geoid", "date").agg(F.min("landed_on").alias("active_on"))
    first_fire = versions.groupBy("geoid", "date").agg(F.min("since").alias("first_since"))

    zero = (
        active.join(first_fire, ["geoid", "date"], "left")
        .select(
            F.greatest(day_index("active_on"), F.lit(0).cast("long")).alias("s"),
            F.least(F.coalesce(day_index("first_since"), end), end).alias("e"),
            F.lit(0).cast("double").alias("num_fires"),
            F.lit(0).cast("double").alias("avg_bright"),
            F.lit(0).cast("double").alias("avg_frp"),
        )
    )
    fired = (
        active.join(versions, ["geoid", "date"])
        .select(
            F.greatest(day_index(F.greatest("active_on", "since")), F.lit(0).cast("long")).alias("s"),
            F.least(F.coalesce(day_index("until"), end), end).alias("e"),
            F.col("num_fires").cast("double").alias("num_fires"),
            "avg_bright",
            "avg_frp",
        )
    )
    weather_iv = weather.select(
        F.greatest(day_index("landed_on"), F.lit(0).cast("long")).alias("s"),
        end.alias("e"),
        *[F.col(c) for c in _WEATHER],
    )
    intervals = (
        zero.unionByName(fired)
        .unionByName(weather_iv, allowMissingColumns=True)
        .where(F.col("s") < F.col("e"))
    )
    blocks = _blocks(intervals, levels)
    cols = list(_FIRE) + list(_WEATHER)
    per_block = blocks.groupBy("j", "b").agg(
        *[F.min(c).alias(f"min_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols]
    )
    days = (
        weather.where(F.col("date").isNotNull())
        .select(F.col("date").alias("day"))
        .distinct()
        .withColumn("t", day_index("day"))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(levels))))
        .withColumn("b", F.expr("shiftright(t, j)"))
    )
    return days.join(per_block, ["j", "b"]).groupBy("day").agg(
        *[F.min(f"min_{c}").alias(f"min_{c}") for c in cols], *[F.max(f"max_{c}").alias(f"max_{c}") for c in cols]
    )


def as_of_replay(loadable: DataFrame, enriched: DataFrame, features=config.RISK_FEATURES) -> DataFrame:
    """The replayed report: for each replay day D, the rows dated D of the refresh
    that would have run on D."""
    weather = landed_weather(loadable)
    span = weather.where(F.col("date").isNotNull()).agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day")
    ).first()
    if span is None or span["first_day"] is None:
        return loadable.sparkSession.createDataFrame([], schemas.REPORT_SCHEMA)
    versions = fire_versions(first_seen_detections(enriched))
    bounds = replay_bounds(weather, versions, span["first_day"], span["last_day"])

    today = versions.where(
        (F.col("since") <= F.col("date")) & (F.col("until").isNull() | (F.col("until") > F.col("date")))
    ).select("geoid", "date", F.col("num_fires").cast("bigint").alias("num_fires"), "avg_bright", "avg_frp")
    rows = (
        weather.where(F.col("date").isNotNull() & (F.col("landed_on") <= F.col("date")))
        .join(today, ["geoid", "date"], "left")
        .select(schemas.COMBINED_NAMES)
    )
    with_bounds = rows.join(F.broadcast(bounds), rows["date"] == bounds["day"]).drop("day")
    return R.score(R.scale_with_bounds(with_bounds, features), features)
