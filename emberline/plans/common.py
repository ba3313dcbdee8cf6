"""Building blocks shared by the jobs: enriched detections, fire summaries and the
weather rows every report starts from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import detections as D
from emberline.operators import risk as R
from emberline.operators import spatial as S
from emberline.operators import weather as W
from emberline.session import apply_job_settings, materialize, new_work_dir, shared_root
from emberline.sources import tables as T


@dataclass
class JobRun:
    """One run of a job: the session, the folder holding the input tables, and a
    fresh work folder under the shared checkpoint folder."""

    spark: SparkSession
    tables: str
    work: str

    @classmethod
    def start(cls, spark: SparkSession, tables: str, name: str) -> "JobRun":
        apply_job_settings(spark)
        return cls(spark, tables, new_work_dir(spark, name))

    def index(self, release: str = "boundaries") -> S.CountyIndex:
        return S.county_index(T.read_boundaries(self.spark, self.tables, release), shared_root(self.spark))


def enriched_detections(run: JobRun, landed: DataFrame | None = None, index: S.CountyIndex | None = None) -> DataFrame:
    """Landed detections (NaN and infinities read as NULL) with ``county_geoid``."""
    if landed is None:
        landed = D.landed_detections(T.read_detections(run.spark, run.tables))
    return S.assign_county(T.clean_detections(landed), index or run.index(), f"{run.work}/far")


def qualified(run: JobRun, enriched: DataFrame | None = None) -> DataFrame:
    return D.qualified_detections(enriched if enriched is not None else enriched_detections(run))


def fires(run: JobRun, enriched: DataFrame | None = None) -> DataFrame:
    return D.county_day_fires(qualified(run, enriched))


def loadable_weather(run: JobRun) -> DataFrame:
    return W.loadable_weather(T.read_weather(run.spark, run.tables))


def combined(run: JobRun, weather_rows: DataFrame | None = None, enriched: DataFrame | None = None) -> DataFrame:
    """weather_fire_join, written once to the work folder: it feeds both the global
    bounds and the per-row scores, and is weather-sized, far smaller than detections."""
    distinct = W.weather_distinct(weather_rows if weather_rows is not None else loadable_weather(run))
    joined = R.weather_fire_join(distinct, fires(run, enriched))
    return materialize(joined, f"{run.work}/combined")


def publish(report: DataFrame, path: str) -> DataFrame:
    """Replace the published snapshot at ``path`` and return it as stored."""
    return materialize(report, path)
