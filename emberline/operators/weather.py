"""Weather operators: loadable rows, repeat removal, conflicting forecasts and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline import schemas
from emberline.functions.columns import is_loadable_object, pad_geoid


def loadable_weather(weather: DataFrame) -> DataFrame:
    """Rows of data objects only, with geoid padded to five characters; all else unchanged."""
    return weather.where(is_loadable_object("object_name")).withColumn(
        "geoid", pad_geoid("geoid")
    )


def weather_distinct(loadable: DataFrame) -> DataFrame:
    """Each distinct 12-column forecast row once. Two different forecasts for one
    county-day both stay; arrival columns do not count."""
    return loadable.select(schemas.WEATHER_FILE_NAMES).distinct()


def conflicting_forecasts(distinct_weather: DataFrame) -> DataFrame:
    """County-days with more than one distinct forecast: their count and the spread of temp_max_f."""
    return (
        distinct_weather.where(F.col("date").isNotNull())
        .groupBy("geoid", "date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            (F.max("temp_max_f") - F.min("temp_max_f")).alias("temp_max_spread"),
        )
        .where(F.col("versions") >= 2)
    )


def coverage_gaps(county_ids: DataFrame, loadable: DataFrame) -> DataFrame:
    """County-days with no loaded weather between the first and last loaded date.

    Works from each county's covered dates: the gaps between consecutive
    covered days, before the first and after the last, are expanded into
    missing days. A county with no weather at all misses the whole range. No
    counties-by-days grid is ever built, so the work follows the gaps.
    """
    dated = loadable.where(F.col("date").isNotNull())
    bounds = dated.agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    covered = (
        dated.select("geoid", "date")
        .distinct()
        .join(county_ids.select("geoid").distinct(), "geoid")
    )
    w = Window.partitionBy("geoid").orderBy("date")
    with_next = covered.select(
        "geoid", "date", F.lead("date").over(w).alias("next_day"),
        F.lag("date").over(w).alias("prev_day"),
    ).crossJoin(F.broadcast(bounds))
    inner = with_next.where(F.col("next_day").isNotNull() & (F.datediff("next_day", "date") > 1)).select(
        "geoid", F.date_add("date", 1).alias("a"), F.date_sub("next_day", 1).alias("b")
    )
    head = with_next.where(F.col("prev_day").isNull() & (F.col("date") > F.col("first_day"))).select(
        "geoid", F.col("first_day").alias("a"), F.date_sub("date", 1).alias("b")
    )
    tail = with_next.where(F.col("next_day").isNull() & (F.col("date") < F.col("last_day"))).select(
        "geoid", F.date_add("date", 1).alias("a"), F.col("last_day").alias("b")
    )
    uncovered = (
        county_ids.select("geoid")
        .distinct()
        .join(covered.select("geoid").distinct(), "geoid", "left_anti")
        .crossJoin(F.broadcast(bounds))
        .where(F.col("first_day").isNotNull())
        .select("geoid", F.col("first_day").alias("a"), F.col("last_day").alias("b"))
    )
    ranges = inner.unionByName(head).unionByName(tail).unionByName(uncovered)
    return ranges.select("geoid", F.explode(F.sequence("a", "b")).alias("date"))
