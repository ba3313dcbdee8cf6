"""Detection and county-assignment jobs. Each takes a session and the folder
holding the input tables, runs over the whole tables and returns its result."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline import config, schemas
from emberline.functions.columns import resolve_run_date
from emberline.operators import boundaries as B
from emberline.operators import coverage as CV
from emberline.operators import detections as D
from emberline.operators import incidents as FI
from emberline.operators import ingest as I
from emberline.operators import releases as RD
from emberline.operators import reports as RP
from emberline.operators import spatial as S
from emberline.operators import surroundings as SU
from emberline.plans.common import JobRun, enriched_detections, fires, qualified
from emberline.session import materialize, path_exists
from emberline.sources import files as FS
from emberline.sources import tables as T
from emberline.streaming.detection_stream import read_stream_enriched, start_detection_enrichment
from emberline.streaming.fire_alerts import read_fire_alerts, start_fire_alerts


# Boundaries and assignment ---------------------------------------------------


def boundary_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return B.boundary_catalog(T.read_boundaries(spark, tables))


def boundary_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return B.boundary_rejects(T.read_boundaries(spark, tables))


def point_in_polygon(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "point-in-polygon")
    return S.point_in_polygon(T.clean_detections(T.read_detections(spark, tables)), run.index())


def nearest_county(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "nearest-county")
    return S.nearest_county(T.clean_detections(T.read_detections(spark, tables)), run.index(), f"{run.work}/far")


def assign_county(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "assign-county")
    return S.assign_county(T.clean_detections(T.read_detections(spark, tables)), run.index(), f"{run.work}/far")


def assignment_audit(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "assignment-audit")
    return S.assignment_audit(T.clean_detections(T.read_detections(spark, tables)), run.index(), f"{run.work}/far")


# Landing -------------------------------------------------------------------


def land_detections(detections: DataFrame, root: str, run_dates=None) -> DataFrame:
    """Land the given run days (default: yesterday in UTC; ``"all"``: every day) as raw
    CSV per run day and feed, keeping rows inside the landing box. A requested day and feed
    without rows replaces what was landed before by an empty file. Returns the kept rows."""
    days = None
    if run_dates != "all":
        days = [str(resolve_run_date(d)) for d in (run_dates if isinstance(run_dates, (list, tuple)) else [run_dates])]
        detections = detections.where(F.col("run_date").isin(days))
    landed = D.landed_detections(detections)
    FS.write_landed_detections(landed, root)
    if days is not None:
        requested = {(day, feed) for day in days for feed in config.DETECTION_FEEDS}
    else:
        requested = {
            (str(r["run_date"]), r["source"])
            for r in D.landed_detections(detections, box=(-math.inf, -math.inf, math.inf, math.inf))
            .select("run_date", "source").distinct().collect()
        }
    present = {(str(r["run_date"]), r["source"]) for r in landed.select("run_date", "source").distinct().collect()}
    FS.write_empty_landing_groups(detections.sparkSession, root, sorted(requested - present))
    return landed


def enrich_run_days(
    spark: SparkSession, landing_root: str, index: S.CountyIndex, enriched_root: str, run_dates=None, work: str | None = None
) -> None:
    """Enrich landed run days (default: yesterday in UTC; ``"all"``: every landed day)
    and replace each day's Parquet folder, also when the day now has no rows."""
    raw = FS.read_landed_detections(spark, landing_root)
    days = landed_days = []  # every landed day has rows to write, so none needs an empty file
    if run_dates != "all":
        days = [resolve_run_date(d) for d in (run_dates if isinstance(run_dates, (list, tuple)) else [run_dates])]
        raw = raw.where(F.col("run_date").isin([str(d) for d in days]))
        landed_days = [r["run_date"] for r in raw.select("run_date").distinct().collect()]
    enriched = S.assign_county(T.clean_detections(raw), index, f"{work or enriched_root + '-work'}/far")
    FS.write_enriched_days(enriched, enriched_root, days, landed_days)


def detection_landing(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "detection-landing")
    land_detections(T.read_detections(spark, tables), f"{run.work}/landing", "all")
    return FS.read_landed_detections(spark, f"{run.work}/landing")


def detection_bbox_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return D.bbox_rejects(T.read_detections(spark, tables))


def detection_ingest_status(spark: SparkSession, tables: str) -> DataFrame:
    return I.detection_ingest_status(T.read_landed_objects(spark, tables), T.read_detections(spark, tables))


def landed_feed_status(spark: SparkSession, tables: str) -> DataFrame:
    """Land every run day, then report which feeds the landing folder holds."""
    run = JobRun.start(spark, tables, "landed-status")
    detections = T.read_detections(spark, tables)
    land_detections(detections, f"{run.work}/landing", "all")
    return CV.landed_feed_status(FS.read_landed_detections(spark, f"{run.work}/landing"), detections)


def feed_coverage_by_county(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "feed-coverage")
    return CV.feed_coverage_by_county(enriched_detections(run), work=run.work)


def feed_daily_volume(spark: SparkSession, tables: str) -> DataFrame:
    return D.feed_daily_volume(T.read_detections(spark, tables))


def late_detections(spark: SparkSession, tables: str) -> DataFrame:
    return D.late_detections(D.landed_detections(T.read_detections(spark, tables)))


# Enrichment ----------------------------------------------------------------


def detection_county_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Land every run day, then enrich each landed day into its own Parquet folder."""
    run = JobRun.start(spark, tables, "detection-enrichment")
    land_detections(T.read_detections(spark, tables), f"{run.work}/landing", "all")
    enrich_run_days(spark, f"{run.work}/landing", run.index(), f"{run.work}/enriched", "all", run.work)
    return FS.read_enriched_detections(spark, f"{run.work}/enriched")


def backfill_boundaries(
    spark: SparkSession, landing_root: str, boundaries: DataFrame, enriched_root: str, work: str
) -> None:
    """Re-enrich every landed run day with ``boundaries`` and replace every day folder
    of ``enriched_root``, including days that no longer have rows."""
    index = S.build_county_index(boundaries, f"{work}/index")
    raw = FS.read_landed_detections(spark, landing_root)
    landed_days = [r["run_date"] for r in raw.select("run_date").distinct().collect()]
    stored_days = []
    if path_exists(spark, enriched_root):
        stored = FS.read_enriched_detections(spark, enriched_root)
        stored_days = [r["run_date"] for r in stored.select("run_date").distinct().collect()]
    enriched = S.assign_county(T.clean_detections(raw), index, f"{work}/far")
    FS.write_enriched_days(enriched, enriched_root, set(landed_days) | set(stored_days), landed_days)


def boundary_change_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich all landed days with the earlier boundary release, as they were stored until the
    new one came out, then backfill every stored day with the new release."""
    run = JobRun.start(spark, tables, "boundary-backfill")
    land_detections(T.read_detections(spark, tables), f"{run.work}/landing", "all")
    earlier = run.index("boundaries_earlier")
    enrich_run_days(spark, f"{run.work}/landing", earlier, f"{run.work}/enriched", "all", run.work)
    boundaries = T.read_boundaries(spark, tables)
    backfill_boundaries(spark, f"{run.work}/landing", boundaries, f"{run.work}/enriched", f"{run.work}/backfill")
    return FS.read_enriched_detections(spark, f"{run.work}/enriched")


def boundary_release_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Which counties the new boundary release takes detections from, and which get them.
    Reads landed detections only; stored enriched days stay as they are."""
    run = JobRun.start(spark, tables, "release-diff")
    landed = T.clean_detections(D.landed_detections(T.read_detections(spark, tables)))
    return RD.boundary_release_diff(landed, run.index("boundaries_earlier"), run.index(), run.work)


# Fire summaries --------------------------------------------------------------


def qualified_detections(spark: SparkSession, tables: str) -> DataFrame:
    return qualified(JobRun.start(spark, tables, "qualified-detections"))


def county_day_fires(spark: SparkSession, tables: str) -> DataFrame:
    return fires(JobRun.start(spark, tables, "county-day-fires"))


def fire_incidents(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "fire-incidents")
    return FI.fire_incidents(qualified(run), f"{run.work}/incidents")


def static_heat_detections(spark: SparkSession, tables: str) -> DataFrame:
    """Detections of flares, furnaces and the like, which fire summaries count as fires."""
    run = JobRun.start(spark, tables, "static-heat")
    return SU.static_heat_detections(qualified(run), run.work)


def fires_near_county(spark: SparkSession, tables: str) -> DataFrame:
    """Fires that burn just outside a county, which its own score does not see."""
    run = JobRun.start(spark, tables, "fires-near-county")
    return SU.fires_near_county(qualified(run), T.read_boundaries(spark, tables), run.index(), run.work)


def county_fire_season_summary(spark: SparkSession, tables: str) -> DataFrame:
    return RP.county_fire_season_summary(qualified(JobRun.start(spark, tables, "fire-season")))


def state_week_fire_activity(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "state-week-fires")
    return RP.state_week_fire_activity(qualified(run), T.read_gazetteer(spark, tables))


def merge_fire_summary(enriched_batch: DataFrame, store: str, work: str) -> None:
    """Merge newly landed enriched rows into the stored county-day fire summary.

    The store keeps the distinct qualified detections (``keys``, partitioned by
    date) and the summary (``summary``, partitioned by date). Detections not
    stored yet are added to those that are, and the summary of the dates that
    the batch touches is counted anew from the stored detections, so merging the
    same rows again changes nothing, also after a merge that broke off.
    """
    spark = enriched_batch.sparkSession
    keys_path, summary_path = f"{store}/keys", f"{store}/summary"
    batch = materialize(D.qualified_detections(enriched_batch), f"{work}/batch")
    keys = added = batch
    if path_exists(spark, keys_path):
        touched_dates = batch.select("date").distinct()
        stored = spark.read.parquet(keys_path).join(touched_dates, "date", "left_semi")
        both = stored.withColumn("stored", F.lit(True)).unionByName(batch.withColumn("stored", F.lit(False)))
        keys = materialize(both.groupBy(*batch.columns).agg(F.max("stored").alias("stored")), f"{work}/keys")
        added = keys.where(~F.col("stored")).drop("stored")
    added.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(keys_path)
    (
        D.county_day_fires(keys)
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(summary_path)
    )


def county_day_fires_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Land and enrich every run day, then merge the enriched days into the stored
    summary in two ascending batches of run days, merging the second twice."""
    run = JobRun.start(spark, tables, "fires-merge")
    land_detections(T.read_detections(spark, tables), f"{run.work}/landing", "all")
    enrich_run_days(spark, f"{run.work}/landing", run.index(), f"{run.work}/enriched", "all", run.work)
    enriched = FS.read_enriched_detections(spark, f"{run.work}/enriched")
    days = sorted(r["run_date"] for r in enriched.select("run_date").distinct().collect())
    if not days:
        return spark.createDataFrame([], "geoid string, date date, num_fires bigint, avg_bright double, avg_frp double")
    middle = days[len(days) // 2]
    early, late = F.col("run_date") < F.lit(middle), F.col("run_date") >= F.lit(middle)
    for i, part_filter in enumerate((early, late, late)):
        part = enriched.where(part_filter)
        merge_fire_summary(part, f"{run.work}/store", f"{run.work}/merge{i}")
    summary = spark.read.parquet(f"{run.work}/store/summary")
    return summary.select(schemas.FIRE_SUMMARY_NAMES)


def unmatched_fire_days(spark: SparkSession, tables: str) -> DataFrame:
    from emberline.operators import weather as W
    from emberline.plans.common import loadable_weather

    run = JobRun.start(spark, tables, "unmatched-fire-days")
    return RP.unmatched_fire_days(fires(run), W.weather_distinct(loadable_weather(run)))


def enriched_for_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Lazy enriched detections of the tables (landing filter applied)."""
    return enriched_detections(JobRun.start(spark, tables, "enriched"))


def land_and_stream(run: JobRun, start_stream: Callable[[str], StreamingQuery]) -> None:
    """Land the earlier half of the run days, stream them, land the rest and start the stream
    again. ``start_stream(landing)`` starts the query from the same checkpoint each time."""
    detections = T.read_detections(run.spark, run.tables)
    days = sorted(r["run_date"] for r in detections.select("run_date").distinct().collect())
    split = days[len(days) // 2] if days else None
    for part in ((F.col("run_date") < F.lit(split)), (F.col("run_date") >= F.lit(split))) if split else ():
        land_detections(detections.where(part), f"{run.work}/landing", "all")
        start_stream(f"{run.work}/landing").awaitTermination()


def detection_enrichment_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched rows as the stream leaves them, restarted half-way from its checkpoint."""
    run = JobRun.start(spark, tables, "detection-stream")
    index, enriched = run.index(), f"{run.work}/enriched"
    land_and_stream(
        run,
        lambda landing: start_detection_enrichment(spark, landing, index, enriched, f"{run.work}/checkpoint", run.work),
    )
    return read_stream_enriched(spark, enriched)


def new_fire_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Counties where fire showed up after a quiet week, raised as detections land."""
    run = JobRun.start(spark, tables, "fire-alerts")
    index, store = run.index(), f"{run.work}/alerts"
    land_and_stream(
        run, lambda landing: start_fire_alerts(spark, landing, index, store, f"{run.work}/checkpoint", run.work)
    )
    return read_fire_alerts(spark, store)
