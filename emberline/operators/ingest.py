"""Detection ingest status: which feeds landed on each run day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline import config


def detection_manifest(detections: DataFrame, feeds=config.DETECTION_FEEDS) -> DataFrame:
    """Every (run_date, source) pair that should land: each day from the first to
    the last run day, times each feed, with the expected object name."""
    bounds = detections.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b"))
    days = bounds.where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("run_date"))
    manifest = days.select("run_date", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("source"))
    return manifest.withColumn(
        "name",
        F.concat(F.date_format("run_date", "yyyy-MM-dd"), F.lit("/"), F.col("source"), F.lit("-raw.csv")),
    )


def detection_ingest_status(
    landed_objects: DataFrame,
    detections: DataFrame,
    feeds=config.DETECTION_FEEDS,
    bucket: str = config.DETECTION_BUCKET,
) -> DataFrame:
    """Per run day: feeds landed, feeds failed (sorted names) and the day's status."""
    names = (
        landed_objects.where(F.col("bucket") == bucket)
        .select("name")
        .distinct()
        .withColumn("landed", F.lit(True))
    )
    matched = detection_manifest(detections, feeds).join(names, "name", "left")
    landed = F.coalesce(F.col("landed"), F.lit(False))
    per_day = matched.groupBy("run_date").agg(
        F.count(F.when(landed, 1)).alias("n_ok"),
        F.array_sort(F.collect_list(F.when(~landed, F.col("source")))).alias("failed_sources"),
    )
    n_feeds = len(feeds)
    n_failed = F.lit(n_feeds) - F.col("n_ok")
    status = (
        F.when(n_failed == 0, F.lit(config.STATUS_OK))
        .when(n_failed < n_feeds, F.lit(config.STATUS_PARTIAL))
        .otherwise(F.lit(config.STATUS_FAILED))
    )
    return per_day.select(
        "run_date",
        F.col("n_ok").cast("int").alias("n_ok"),
        n_failed.cast("int").alias("n_failed"),
        "failed_sources",
        status.cast("int").alias("status"),
    )
