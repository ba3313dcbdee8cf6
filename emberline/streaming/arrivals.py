"""Replay the arrivals of the weather table as landed files, and run the weather streams over them.

The weather table keeps every landed row with its object name and arrival time. Each arrival
becomes a CSV file again, ``<arrival time in microseconds>-<delivery>/<object name>``; an object
whose rows are all there k times was delivered k times. The earlier half of the arrivals lands
and is streamed, then the rest lands and the stream starts again from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline import schemas
from emberline.plans.common import JobRun, fires
from emberline.session import materialize
from emberline.sources import tables as T
from emberline.sources.files import CSV_WRITE_OPTIONS
from emberline.sources.objects import write_objects
from emberline.streaming.refresh_on_arrival import start_refresh_on_arrival
from emberline.streaming.weather_load import read_loaded_weather, start_weather_load


def arrival_files(weather: DataFrame) -> DataFrame:
    """One row per delivered file: ``arrived`` (microseconds), ``object_name`` below the landing
    folder, and the CSV text as ``body``. A file holds one row per county at most."""
    arrival = ["object_name", "landed_at"]
    copies = weather.groupBy(*arrival, *schemas.WEATHER_FILE_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    deliveries = copies.groupBy(*arrival).agg(F.min("copies").alias("deliveries"))
    # copies that don't divide evenly go with the first delivery
    own = F.floor(F.col("copies") / F.col("deliveries")) + F.when(F.col("delivery") == 0, F.col("copies") % F.col("deliveries")).otherwise(0)
    line = F.to_csv(F.struct(*schemas.WEATHER_FILE_NAMES), {k: v for k, v in CSV_WRITE_OPTIONS.items() if k != "header"})
    header = ",".join(schemas.WEATHER_FILE_NAMES)
    return (
        copies.join(deliveries, arrival)
        .withColumn("delivery", F.explode(F.sequence(F.lit(0).cast("long"), F.col("deliveries") - 1)))
        .select(*arrival, "delivery", F.explode(F.array_repeat(line, own.cast("int"))).alias("line"))
        .groupBy(*arrival, "delivery")
        .agg(F.array_join(F.array_append(F.array_insert(F.sort_array(F.collect_list("line")), 1, F.lit(header)), F.lit("")), "\n").alias("body"))
        .select(
            F.unix_micros("landed_at").alias("arrived"),
            F.concat(F.unix_micros("landed_at").cast("string"), F.lit("-"), "delivery", F.lit("/"), "object_name").alias("object_name"),
            "body",
        )
    )


def stream_in_two_phases(run: JobRun, start_stream: Callable[[str], StreamingQuery]) -> None:
    """Land the earlier arrivals, stream them, land the rest and start the stream again.
    ``start_stream(landing)`` starts the query from the same checkpoint each time."""
    landing = f"{run.work}/landing"
    files = materialize(arrival_files(T.read_weather(run.spark, run.tables)), f"{run.work}/arrivals")
    middle = F.lit(files.agg(F.percentile_approx("arrived", 0.5)).first()[0])
    for part in (F.col("arrived") < middle, F.col("arrived") >= middle):
        write_objects(files.where(part), landing)
        start_stream(landing).awaitTermination()


def weather_load_on_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """The weather table as the stream loads it from landed files."""
    run = JobRun.start(spark, tables, "weather-load")
    table = f"{run.work}/weather"
    stream_in_two_phases(
        run, lambda landing: start_weather_load(spark, landing, table, f"{run.work}/checkpoint", max_files_per_trigger=50)
    )
    return read_loaded_weather(spark, table)


def risk_refresh_on_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """The risk report as the last arrival leaves it."""
    run = JobRun.start(spark, tables, "refresh-on-arrival")
    summary = materialize(fires(run), f"{run.work}/fires")
    stream_in_two_phases(
        run,
        lambda landing: start_refresh_on_arrival(
            spark, landing, f"{run.work}/weather", summary, f"{run.work}/report",
            f"{run.work}/checkpoint", run.work, max_files_per_trigger=200,
        ),
    )
    return spark.read.parquet(f"{run.work}/report")
