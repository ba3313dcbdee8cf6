"""Raise an alert as soon as a county that was quiet shows fire.

Landed detection files are read as a stream. Each micro-batch stores its qualified detections
(``detections``), counts anew the county-days of the run days it touches (``days``), and adds the
alerts that were not raised before (``alerts``). All it writes is named by run day or micro-batch, so
one that runs again replaces exactly what it wrote: no alert is lost or raised twice.

Run days land in order. A file that lands late for an older run day still counts there and may raise
that day's alert, but alerts already raised for later days stay raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.operators import detections as D
from emberline.operators import spatial as S
from emberline.session import path_exists
from emberline.sources.tables import clean_detections
from emberline.streaming.detection_stream import landed_detection_stream

QUIET_DAYS = 7

SEEN = "geoid string, date date, bright_ti4 double, confidence string, frp double, latitude double, longitude double, run_date date, batch long"
DAYS = "geoid string, detections long, max_frp double, last_date date, run_date date"
ALERTS = "geoid string, run_date date, quiet_since date, batch long"


def fires_after_quiet(days: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """County-days (geoid, run_date) with none of the same county on the ``quiet_days`` calendar
    days before, and ``quiet_since``, the county's latest earlier one (NULL: its first)."""
    earlier = F.lag("run_date").over(Window.partitionBy("geoid").orderBy("run_date"))
    return (
        days.select("geoid", "run_date", earlier.alias("quiet_since"))
        .where(F.col("quiet_since").isNull() | (F.datediff("run_date", "quiet_since") > quiet_days))
    )


def start_fire_alerts(
    spark: SparkSession,
    landing: str,
    index: S.CountyIndex,
    store: str,
    checkpoint: str,
    work: str,
    quiet_days: int = QUIET_DAYS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start raising alerts for the detection files under ``landing`` until no file is left."""

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        enriched = S.assign_county(clean_detections(batch), index, f"{work}/far-{batch_id}")
        found = D.qualified_detections(enriched.where("county_geoid IS NOT NULL"), by=("run_date",))
        (
            found.withColumn("batch", F.lit(batch_id).cast("long"))
            .hint("rebalance", "run_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date", "batch")
            .parquet(f"{store}/detections")
        )
        seen = spark.read.schema(SEEN).parquet(f"{store}/detections")
        touched = seen.where(F.col("batch") == batch_id).select("run_date").distinct()
        (
            seen.join(F.broadcast(touched), "run_date", "left_semi")
            .drop("batch")
            .distinct()
            .groupBy("geoid", "run_date")
            .agg(F.count(F.lit(1)).alias("detections"), F.max("frp").alias("max_frp"), F.max("date").alias("last_date"))
            .hint("rebalance", "run_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date")
            .parquet(f"{store}/days")
        )
        days = spark.read.schema(DAYS).parquet(f"{store}/days")
        # an empty folder for this micro-batch first, so that there is always a table of alerts to read
        place = f"{store}/alerts/batch={batch_id}"
        spark.createDataFrame([], "geoid string, run_date date, quiet_since date").write.mode("overwrite").parquet(place)
        raised = spark.read.schema(ALERTS).parquet(f"{store}/alerts").where(F.col("batch") < batch_id)
        (
            fires_after_quiet(days, quiet_days)
            .join(F.broadcast(touched), "run_date", "left_semi")
            .join(raised, ["geoid", "run_date"], "left_anti")
            .select("geoid", "run_date", "quiet_since")
            .write.mode("overwrite")
            .parquet(place)
        )

    return (
        landed_detection_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(raise_alerts)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_fire_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Every alert raised so far, with what its run day has shown up to now: the number of distinct
    detections, their largest power, and their latest date, which tells a late report from a new fire.
    No rows if nothing has landed yet."""
    if not path_exists(spark, f"{store}/alerts"):
        return spark.createDataFrame(
            [], "geoid string, run_date date, detections long, max_frp double, last_date date, quiet_since date"
        )
    raised = spark.read.schema(ALERTS).parquet(f"{store}/alerts")
    days = spark.read.schema(DAYS).parquet(f"{store}/days")
    return raised.join(days, ["geoid", "run_date"]).select(
        "geoid", "run_date", "detections", "max_frp", "last_date", "quiet_since"
    )
