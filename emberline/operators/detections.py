"""Detection operators: landing box, fire qualification, county-day summary,
feed volume and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline import config, schemas
from emberline.functions.columns import finite_or_null, is_number_outside
from emberline.functions.sums import order_free_sums


def outside_box(box: tuple[float, float, float, float] = config.LANDING_BOX):
    """True for a row whose latitude or longitude is a number outside the box.
    NULL and NaN coordinates are never outside."""
    west, south, east, north = box
    return is_number_outside("latitude", south, north) | is_number_outside("longitude", west, east)


def landed_detections(
    detections: DataFrame,
    feeds: tuple[str, ...] = config.DETECTION_FEEDS,
    box: tuple[float, float, float, float] = config.LANDING_BOX,
) -> DataFrame:
    """Rows that land: known feeds, inside the landing box. Values unchanged."""
    return detections.where(F.col("source").isin(list(feeds)) & ~outside_box(box))


def bbox_rejects(
    detections: DataFrame, box: tuple[float, float, float, float] = config.LANDING_BOX
) -> DataFrame:
    """Rows that landing drops for their position, each as often as it occurs."""
    return detections.where(outside_box(box)).select(schemas.DETECTION_NAMES)


def is_trusted(confidence: str = "confidence", trusted=config.TRUSTED_CONFIDENCE):
    return F.col(confidence).isin(list(trusted))


def qualified_detections(enriched: DataFrame, trusted=config.TRUSTED_CONFIDENCE, by: tuple[str, ...] = ()) -> DataFrame:
    """Detections that count as fires, one row per distinct detection per county and day.

    Input: enriched rows (NaN and infinities already NULL). Time of day,
    satellite, feed and run day are not part of a detection's identity, so the
    same detection landed twice or by two feeds counts once. ``by`` names columns
    to keep, such as ``run_date``; a detection then counts once for each of their values.
    """
    return (
        enriched.where(
            is_trusted("confidence", trusted)
            & F.col("bright_ti4").isNotNull()
            & F.col("frp").isNotNull()
            & F.col("acq_date").isNotNull()
        )
        .select(
            F.col("county_geoid").alias("geoid"),
            F.col("acq_date").alias("date"),
            "bright_ti4",
            "confidence",
            "frp",
            "latitude",
            "longitude",
            *by,
        )
        .distinct()
    )


def county_day_fires(qualified: DataFrame) -> DataFrame:
    """Per (geoid, date): number of distinct qualified detections, mean brightness, mean power.
    The means don't depend on the order of the rows."""
    sums = order_free_sums(qualified, ["geoid", "date"], ["bright_ti4", "frp"])
    return sums.select(
        "geoid",
        "date",
        F.col("n").alias("num_fires"),
        (F.col("bright_ti4") / F.col("n")).alias("avg_bright"),
        (F.col("frp") / F.col("n")).alias("avg_frp"),
    )


def feed_daily_volume(
    detections: DataFrame,
    feeds: tuple[str, ...] = config.DETECTION_FEEDS,
    box: tuple[float, float, float, float] = config.LANDING_BOX,
    trusted=config.TRUSTED_CONFIDENCE,
) -> DataFrame:
    """Per (run_date, source): raw rows, distinct rows, landed rows and qualifying rows.

    Repeats collapse first (grouping on all columns, with map-side combining),
    so the per-feed count works on distinct rows with their multiplicities and
    a hot feed day never lands all its raw rows in one task.
    """
    landed = F.col("source").isin(list(feeds)) & ~outside_box(box)
    qualifies = (
        landed
        & is_trusted("confidence", trusted)
        & finite_or_null("bright_ti4").isNotNull()
        & finite_or_null("frp").isNotNull()
        & F.col("acq_date").isNotNull()
    )
    counted = detections.groupBy(*schemas.DETECTION_NAMES).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("run_date", "source").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(landed, F.col("n"))), F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce(F.sum(F.when(qualifies, F.col("n"))), F.lit(0)).cast("bigint").alias("qualified_rows"),
    )


def late_detections(landed: DataFrame) -> DataFrame:
    """Per (run_date, acq_date) with run_date after acq_date: days late and row count."""
    return (
        landed.where(F.col("acq_date").isNotNull() & (F.col("run_date") > F.col("acq_date")))
        .groupBy("run_date", "acq_date")
        .agg(F.count(F.lit(1)).alias("late_rows"))
        .select(
            "run_date",
            "acq_date",
            F.datediff("run_date", "acq_date").cast("int").alias("days_late"),
            "late_rows",
        )
    )
