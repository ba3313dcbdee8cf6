"""What the satellite feeds see: stored feeds per run day, and detections per feed, county
and day against the county's usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline import config
from emberline.session import materialize

WINDOW_DAYS = 28


def landed_feed_status(landed: DataFrame, days: DataFrame, feeds: tuple[str, ...] = config.DETECTION_FEEDS) -> DataFrame:
    """Per run day, which feeds have rows in the landing folder, and the day's status.

    ``landed`` are the stored raw rows; ``days`` (``run_date``) the days that should have landed:
    every date from its first to its last is reported. A feed stored without rows counts as
    failed. Status: 200 if all feeds landed, 500 if none did, else 207.
    """
    span = days.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b")).where("a is not null")
    expected = span.select(F.explode(F.sequence("a", "b")).alias("run_date")).select(
        "run_date", F.explode(F.array(*map(F.lit, feeds))).alias("source")
    )
    stored = landed.groupBy("run_date", "source").agg(F.count(F.lit(1)).alias("rows"))
    per_day = expected.join(stored, ["run_date", "source"], "left").groupBy("run_date").agg(
        F.count("rows").cast("int").alias("n_ok"),
        F.sort_array(F.collect_list(F.when(F.col("rows").isNull(), F.col("source")))).alias("failed_sources"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("landed_rows"),
    )
    n_failed = len(feeds) - F.col("n_ok")
    return per_day.select(
        "run_date",
        "n_ok",
        n_failed.cast("int").alias("n_failed"),
        "failed_sources",
        "landed_rows",
        F.when(n_failed == 0, config.STATUS_OK)
        .when(F.col("n_ok") == 0, config.STATUS_FAILED)
        .otherwise(config.STATUS_PARTIAL)
        .alias("status"),
    )


def feed_coverage_by_county(enriched: DataFrame, window: int = WINDOW_DAYS, work: str | None = None) -> DataFrame:
    """Per feed, county and day: ``detections``, those of the ``other_feeds``, the ``usual``
    number of the feed there (mean per day over the ``window`` days before) and their ``ratio``.

    Distinct enriched rows with a county are counted. Near the start only the days that exist
    count as days before; the first has no usual number. Days without detections are reported
    as long as there is a usual number, so a feed that falls silent shows a ratio of 0 for a
    window. Instead of filling a grid of days, each day's count is handed to the days after it.
    The counts are used three times; with a folder for them (``work``), detections are read once.
    """
    counts = (
        enriched.distinct()
        .where(F.col("county_geoid").isNotNull())
        .groupBy("source", F.col("county_geoid").alias("geoid"), "run_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if work is not None:
        counts = materialize(counts, f"{work}/counts")
    span = counts.agg(F.min("run_date").alias("_first"), F.max("run_date").alias("_last"))
    own, after = F.col("_after") == 0, F.col("_after") > 0
    per_day = (
        counts.withColumn("_after", F.explode(F.sequence(F.lit(0), F.lit(window))))
        .withColumn("run_date", F.date_add("run_date", F.col("_after")))
        .groupBy("source", "geoid", "run_date")
        .agg(F.sum(F.when(own, F.col("n")).otherwise(0)).alias("detections"), F.sum(F.when(after, F.col("n")).otherwise(0)).alias("_before"))
        .crossJoin(F.broadcast(span))  # a single row
        .where("run_date <= _last")
    )
    all_feeds = counts.groupBy("geoid", "run_date").agg(F.sum("n").alias("_all"))
    days = F.least(F.datediff("run_date", "_first"), F.lit(window))
    return (
        per_day.withColumn("usual", F.try_divide("_before", days))
        .join(all_feeds, ["geoid", "run_date"], "left")
        .select(
            "source",
            "geoid",
            "run_date",
            "detections",
            (F.coalesce("_all", F.lit(0)) - F.col("detections")).alias("other_feeds"),
            "usual",
            F.try_divide("detections", "usual").alias("ratio"),
        )
    )
