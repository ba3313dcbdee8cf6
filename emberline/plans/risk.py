"""Risk report jobs: the daily refresh, its parts, and the reports built on it."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline import schemas
from emberline.operators import counties as C
from emberline.operators import maps as M
from emberline.operators import prediction as P
from emberline.operators import reports as RP
from emberline.operators import risk as R
from emberline.operators import risk_checks as RC
from emberline.operators import weather as W
from emberline.operators.replay import as_of_replay, first_seen_detections
from emberline.plans.common import JobRun, combined, enriched_detections, fires, loadable_weather, publish
from emberline.session import materialize
from emberline.sources import files as FS
from emberline.sources import tables as T

log = logging.getLogger(__name__)


def refresh(run: JobRun, weather_rows: DataFrame | None = None, enriched: DataFrame | None = None, snapshot: str | None = None) -> DataFrame:
    """Recompute the whole report over all history and replace the published snapshot."""
    joined = combined(run, weather_rows, enriched)
    report = R.risk_report(joined)
    return publish(report, snapshot or f"{run.work}/report")


def weather_fire_join(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "weather-fire-join")
    return R.weather_fire_join(W.weather_distinct(loadable_weather(run)), fires(run))


def feature_ranges(spark: SparkSession, tables: str) -> DataFrame:
    return R.feature_ranges(combined(JobRun.start(spark, tables, "feature-ranges")))


def normalized_features(spark: SparkSession, tables: str) -> DataFrame:
    joined = combined(JobRun.start(spark, tables, "normalized-features"))
    return R.normalized_features(joined, R.feature_ranges(joined))


def risk_refresh(spark: SparkSession, tables: str) -> DataFrame:
    return refresh(JobRun.start(spark, tables, "risk-refresh"))


def latest_weather_date(weather_rows: DataFrame) -> dt.date | None:
    return weather_rows.agg(F.max("date").alias("d")).first()["d"]


def report_for_day(report: DataFrame, day: dt.date | str) -> DataFrame:
    """The report rows of one day. Scores come from the full-history bounds, so
    filtering happens after scoring."""
    return report.where(F.col("date") == F.lit(day).cast("date"))


def risk_for_day(spark: SparkSession, tables: str, day: dt.date | str | None = None) -> DataFrame:
    run = JobRun.start(spark, tables, "risk-for-day")
    rows = loadable_weather(run)
    report = refresh(run, rows)
    target = day or latest_weather_date(rows)
    if target is None:
        return report.limit(0)
    return report_for_day(report, target)


def county_risk_map(spark: SparkSession, tables: str, day: dt.date | str | None = None) -> DataFrame:
    """Publish one day's scores (default: the latest day with weather) as a county map: GeoJSON
    under ``map`` of the run's work folder. Returns its rows."""
    run = JobRun.start(spark, tables, "risk-map")
    rows = loadable_weather(run)
    day = day or latest_weather_date(rows)
    shapes = M.simplified_boundaries(T.read_boundaries(spark, tables), run.work)
    published = materialize(M.county_risk_map(shapes, report_for_day(refresh(run, rows), day), day), f"{run.work}/map-rows")
    FS.write_geojson_features(published, f"{run.work}/map")
    return published


def daily_top_risk_counties(spark: SparkSession, tables: str) -> DataFrame:
    return RP.daily_top_risk_counties(refresh(JobRun.start(spark, tables, "top-risk")))


def risk_quantiles_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return RP.risk_quantiles_by_day(refresh(JobRun.start(spark, tables, "risk-quantiles")))


def state_day_risk_summary(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "state-day-risk")
    counties = C.county_dimension(T.read_gazetteer(spark, tables))
    return RP.state_day_risk_summary(refresh(run), counties)


def report_columns(df: DataFrame) -> DataFrame:
    return df.select(schemas.REPORT_NAMES)


def run_daily_pipeline(spark: SparkSession, tables: str, root: str, run: JobRun) -> DataFrame:
    """From raw inputs to the published report, with every stage stored under ``root``.

    Detections: land raw feed files per run day and feed, record the feed
    ingest status, enrich each landed run day into its Parquet folder.
    Weather: append the loadable landed weather files to the weather table,
    turn pending forecast responses into weather CSV per run day, record that
    ingest's status, and append those files too. Then refresh the report over
    all history and publish the snapshot.
    """
    from emberline.operators import counties as C
    from emberline.operators import forecasts as FC
    from emberline.operators import ingest as I
    from emberline.plans import fires as FJ
    from emberline.plans import weather as WJ

    detections = T.read_detections(spark, tables)
    FJ.land_detections(detections, f"{root}/landing/detections", "all")
    I.detection_ingest_status(T.read_landed_objects(spark, tables), detections).write.mode("overwrite").parquet(
        f"{root}/status/detections"
    )
    FJ.enrich_run_days(spark, f"{root}/landing/detections", run.index(), f"{root}/enriched", "all", run.work)

    weather_table = f"{root}/weather"
    WJ.append_weather(T.read_weather(spark, tables), weather_table)
    responses = T.read_forecast_responses(spark, tables)
    batches = materialize_batches(C.forecast_batches(C.county_dimension(T.read_gazetteer(spark, tables))), f"{run.work}/batches")
    rows = WJ.ingest_forecasts(responses, batches, f"{root}/landing/weather", "all")
    FC.weather_ingest_status(responses, batches, rows).write.mode("overwrite").parquet(f"{root}/status/weather")
    WJ.append_weather(FS.read_weather_csv(spark, f"{root}/landing/weather"), weather_table)

    weather_rows = WJ.read_weather_table(spark, weather_table)
    enriched = FS.read_enriched_detections(spark, f"{root}/enriched")
    return refresh(run, weather_rows, enriched, snapshot=f"{root}/published/report")


def materialize_batches(batches: DataFrame, path: str) -> DataFrame:
    """Store the county batch numbering, which pairs responses with counties."""
    from emberline.session import materialize

    return materialize(batches, path)


def risk_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "risk-end-to-end")
    return run_daily_pipeline(spark, tables, f"{run.work}/pipeline", run)


def risk_as_of_replay(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "risk-replay")
    return as_of_replay(loadable_weather(run), enriched_detections(run))


# Checks of the score and prediction -------------------------------------------


def latest_run_day(spark: SparkSession, tables: str) -> dt.date | None:
    """The last run day that any detection has."""
    return T.read_detections(spark, tables).agg(F.max("run_date").alias("d")).first()["d"]


def risk_score_drift(
    spark: SparkSession, tables: str, earlier: dt.date | None = None, later: dt.date | None = None
) -> DataFrame:
    """How scores moved between the refreshes of two days; by default that of the day on which
    weather landed last and the one 180 days before."""
    run = JobRun.start(spark, tables, "risk-drift")
    weather = loadable_weather(run)
    later = later or weather.agg(F.to_date(F.max("landed_at")).alias("d")).first()["d"] or dt.date.today()
    earlier = earlier or later - dt.timedelta(days=180)
    seen = materialize(first_seen_detections(enriched_detections(run)), f"{run.work}/detections")
    before, after = (
        materialize(RC.known_by(day, weather, seen), f"{run.work}/{name}")
        for day, name in ((earlier, "earlier"), (later, "later"))
    )
    return RC.risk_score_drift(before, after)


def risk_score_hit_rate(spark: SparkSession, tables: str) -> DataFrame:
    run = JobRun.start(spark, tables, "risk-hit-rate")
    enriched = materialize(enriched_detections(run), f"{run.work}/enriched")
    replayed = as_of_replay(loadable_weather(run), enriched)
    return RC.risk_score_hit_rate(replayed, fires(run, enriched), latest_run_day(spark, tables))


def unmatched_fire_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of the fires that the published report loses for lack of weather."""
    run = JobRun.start(spark, tables, "unmatched-risk")
    weather = materialize(W.weather_distinct(loadable_weather(run)), f"{run.work}/weather")
    summary = materialize(fires(run), f"{run.work}/fires")
    published = materialize(R.weather_fire_join(weather, summary), f"{run.work}/published")
    return RC.unmatched_fire_risk(RP.unmatched_fire_days(summary, weather), weather, published)


def next_day_fire_model(spark: SparkSession, tables: str) -> DataFrame:
    """Learn the chance of fire on the next day, store the model under ``model`` and its held-out
    log loss under ``quality`` of the run's work folder, and score every row with the stored model."""
    run = JobRun.start(spark, tables, "next-day-fires")
    summary = materialize(fires(run), f"{run.work}/fires")
    joined = R.weather_fire_join(W.weather_distinct(loadable_weather(run)), summary)
    rows = materialize(P.next_day_rows(joined, summary, latest_run_day(spark, tables)), f"{run.work}/rows")
    model = P.learn(rows)
    if model is not None:
        model.write().overwrite().save(f"{run.work}/model")
        model = PipelineModel.load(f"{run.work}/model")
    scored = P.predicted(rows, model)
    quality = materialize(P.model_quality(scored), f"{run.work}/quality").first()
    log.info("held-out log loss %s over %d rows; base rate %s", quality["log_loss"], quality["rows"], quality["base_log_loss"])
    return scored.select("geoid", "date", "held_out", "burned", "probability")
