"""Checks of the published risk score: how it moved between two refreshes, whether it foresaw
fires, and what it would say about fires that it misses for lack of weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline import schemas
from emberline.operators import detections as D
from emberline.operators import risk as R
from emberline.operators import weather as W


def known_by(day: dt.date, loadable: DataFrame, first_seen: DataFrame) -> DataFrame:
    """The rows that a refresh on ``day`` scores: weather landed before the end of the day
    joined to the fires of detections landed on run days up to it."""
    weather = loadable.where(F.col("landed_at") < F.lit(str(day + dt.timedelta(days=1))).cast("timestamp"))
    fires = D.county_day_fires(first_seen.where(F.col("first_run") <= F.lit(str(day)).cast("date")))
    return R.weather_fire_join(W.weather_distinct(weather), fires)


def highest_scores(report: DataFrame, name: str) -> DataFrame:
    """The highest score of each county-day that has one."""
    return report.where("risk_index is not null").groupBy("geoid", "date").agg(F.max("risk_index").alias(name))


def risk_score_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per county-day scored in both refreshes: both scores, the earlier rows scored within the
    later ranges (``rescaled_risk``), and how far the score moved in all and by rescaling alone.

    ``earlier`` and ``later`` are the stored inputs of the two refreshes (``known_by``).
    """
    ranges = R.feature_ranges(later)
    scores = highest_scores(R.risk_report(earlier), "earlier_risk")
    for report, name in (
        (R.risk_report(later), "later_risk"),
        (R.score(R.normalized_features(earlier, ranges)), "rescaled_risk"),
    ):
        # a feature that is constant in one refresh gives no scores there
        scores = scores.join(highest_scores(report, name), ["geoid", "date"], "inner" if name == "later_risk" else "left")
    return scores.select(
        "geoid",
        "date",
        "earlier_risk",
        "later_risk",
        "rescaled_risk",
        F.round(F.col("later_risk") - F.col("earlier_risk"), 4).alias("drift"),
        F.round(F.col("rescaled_risk") - F.col("earlier_risk"), 4).alias("rescaling"),
    )


def risk_score_hit_rate(replayed: DataFrame, fires: DataFrame, last_run_day: dt.date | None) -> DataFrame:
    """Per tenth of the score, how many county-days of the ``replayed`` report there are and how
    many burned the next day (``fires``: geoid, date). County-days without a score have a NULL
    band. Those whose next day may not have landed yet (``last_run_day``) are left out."""
    tomorrow = F.date_add("date", 1)
    scored = (
        replayed.groupBy("geoid", "date").agg(F.max("risk_index").alias("risk"))
        .where(tomorrow <= F.lit(str(last_run_day) if last_run_day else None).cast("date"))
        .select("geoid", tomorrow.alias("date"), F.floor(F.col("risk").cast("decimal(10,4)") * 10).cast("int").alias("band"))
    )
    burned = fires.select("geoid", "date", F.lit(1).alias("burned")).distinct()
    return (
        scored.join(burned, ["geoid", "date"], "left")
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("county_days"), F.count("burned").alias("burned_next_day"))
        .withColumn("hit_rate", F.col("burned_next_day") / F.col("county_days"))
    )


def daily_measures(distinct_weather: DataFrame) -> DataFrame:
    """Each weather measure per county and day: the mean of the values that its forecasts give."""
    # a county-day has a handful of forecasts; in order of size their sum is always the same
    def mean(c: str) -> Column:
        values = F.sort_array(F.collect_list(c))
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v) / F.size(values)).alias(c)

    return distinct_weather.where("geoid is not null and date is not null").groupBy("geoid", "date").agg(*map(mean, schemas.WEATHER_MEASURES))


def with_estimated_weather(fire_days: DataFrame, distinct_weather: DataFrame) -> DataFrame:
    """Add the six weather measures to county-days that have none (geoid, date, ...).

    Each measure lies on the straight line between the county's nearest earlier and nearest
    later day that has a value, however far away; with only one of them it is that value, with
    neither NULL. A window holds the days of one county, so it grows with the calendar alone.
    """
    days = daily_measures(distinct_weather).unionByName(
        fire_days.where("geoid is not null").select("geoid", "date").withColumn("wanted", F.lit(True)), allowMissingColumns=True
    )
    by_day = Window.partitionBy("geoid").orderBy("date")
    until, since = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(0, Window.unboundedFollowing)

    def estimate(c: str) -> Column:
        known = F.when(F.col(c).isNotNull(), F.struct("date", F.col(c).alias("value")))
        before, after = F.last(known, ignorenulls=True).over(until), F.first(known, ignorenulls=True).over(since)
        share = F.datediff("date", before["date"]) / F.datediff(after["date"], before["date"])
        between = before["value"] + (after["value"] - before["value"]) * share
        return F.when(before.isNull(), after["value"]).when(after.isNull(), before["value"]).when(
            before["date"] == after["date"], before["value"]
        ).otherwise(between).alias(c)

    estimates = days.select("geoid", "date", "wanted", *map(estimate, schemas.WEATHER_MEASURES)).where("wanted").drop("wanted")
    return fire_days.join(estimates, ["geoid", "date"], "left")


def unmatched_fire_risk(fire_days: DataFrame, distinct_weather: DataFrame, published: DataFrame) -> DataFrame:
    """Score fire days without a forecast by estimated weather, within the ranges of the
    ``published`` rows, which stay as they are. Such a score may lie outside the usual limits."""
    estimated = with_estimated_weather(fire_days, distinct_weather).select(schemas.COMBINED_NAMES)
    return R.score(R.normalized_features(estimated, R.feature_ranges(published)))
