"""Reports over the risk report and the qualified detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.columns import week_start

# Deciles reported per day.
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def daily_top_risk_counties(report: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` counties with the highest score (a county's best row
    that day), ties by geoid. The window is per date, so a partition holds at
    most one day's counties."""
    best = (
        report.where(F.col("risk_index").isNotNull())
        .groupBy("date", "geoid")
        .agg(F.max("risk_index").alias("risk_index"))
    )
    w = Window.partitionBy("date").orderBy(F.desc("risk_index"), F.asc("geoid"))
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "geoid", "risk_index")
    )


def risk_quantiles_by_day(report: DataFrame, quantiles=DECILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each day's scores, from mergeable sketches
    (rank error at most n / accuracy); every value returned is an actual score."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_day = (
        report.where(F.col("risk_index").isNotNull())
        .groupBy("date")
        .agg(F.percentile_approx("risk_index", qs, accuracy).alias("v"))
    )
    return per_day.select(
        "date",
        F.posexplode("v").alias("i", "risk_index"),
    ).select("date", F.element_at(qs, F.col("i") + 1).alias("q"), "risk_index")


def state_day_risk_summary(report: DataFrame, counties: DataFrame) -> DataFrame:
    """Per (state, date): counties reported and scored, highest and mean score."""
    states = counties.select("geoid", "state").dropDuplicates(["geoid"])
    rows = report.join(states, "geoid", "left")
    return rows.groupBy("state", "date").agg(
        F.countDistinct("geoid").alias("counties"),
        F.countDistinct(F.when(F.col("risk_index").isNotNull(), F.col("geoid"))).alias("scored_counties"),
        F.max("risk_index").alias("max_risk"),
        F.avg("risk_index").alias("mean_risk"),
    )


def state_week_fire_activity(qualified: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per (state, week starting Monday): detections, counties burning, mean radiative power."""
    states = gazetteer.select(F.col("GEOID").alias("geoid"), F.col("USPS").alias("state")).dropDuplicates(["geoid"])
    rows = qualified.where(F.col("geoid").isNotNull()).join(states, "geoid", "left")
    return rows.groupBy("state", week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("detections"),
        F.countDistinct("geoid").alias("counties"),
        F.avg("frp").alias("mean_frp"),
    )


def county_fire_season_summary(qualified: DataFrame) -> DataFrame:
    """Per county: detections, days with fire, first, last and peak day (earliest on ties)."""
    daily = (
        qualified.where(F.col("geoid").isNotNull())
        .groupBy("geoid", "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    peak = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("date").alias("d")))
    out = daily.groupBy("geoid").agg(
        F.sum("n").cast("bigint").alias("detections"),
        F.count(F.lit(1)).alias("fire_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        peak.alias("peak"),
    )
    return out.select(
        "geoid",
        "detections",
        "fire_days",
        "first_date",
        "last_date",
        F.col("peak.d").alias("peak_date"),
        (-F.col("peak.neg_n")).alias("peak_detections"),
    )


def unmatched_fire_days(fires: DataFrame, distinct_weather: DataFrame) -> DataFrame:
    """County-days with fires but no weather row: their fires never reach the report."""
    return (
        fires.where(F.col("geoid").isNotNull())
        .join(distinct_weather.select("geoid", "date"), ["geoid", "date"], "left_anti")
        .select("geoid", "date", "num_fires", "avg_bright", "avg_frp")
    )
