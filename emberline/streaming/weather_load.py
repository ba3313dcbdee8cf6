"""Load weather CSV files into the weather table as they land.

The landing folder receives one folder per arrival event holding the landed
object under its own name, ``<arrival>/<object name>``, so an object
delivered twice arrives twice. An arrival folder named for its time in microseconds
gives the arrival time; otherwise it is when the file was written. Spark's file source lists new files on each
trigger, oldest first; names with a part starting with ``.`` or ``_`` and
names not ending in ``.csv`` never load. The Parquet file sink appends each
micro-batch exactly once (its commit log and the checkpoint survive
restarts), partitioned by forecast date. There is no watermark: late files
are appended whatever their date.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline import schemas
from emberline.functions.columns import file_path, is_loadable_object, pad_geoid
from emberline.sources.files import CSV_READ_OPTIONS

# The file source ignores files older than this, measured from the newest file
# it has seen; late files must never be ignored, so the window is a century.
LATE_FILE_AGE = "36500d"


def arrivals_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed weather rows as a stream: ``object_name``, ``landed_at`` (its
    arrival time) and the twelve file columns, geoid as text."""
    reader = (
        spark.readStream.schema(schemas.WEATHER_FILE_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", LATE_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", landing.rstrip("/"))
    inside = r"^.*?" + re.escape(folder)
    rows = reader.csv(landing)
    named = F.regexp_extract(file_path(), inside + r"/(\d+)[^/]*/", 1).try_cast("long")
    return rows.select(
        F.regexp_extract(file_path(), inside + r"/[^/]+/(.*)$", 1).alias("object_name"),
        F.coalesce(F.timestamp_micros(named), F.col("_metadata.file_modification_time")).alias("landed_at"),
        *schemas.WEATHER_FILE_NAMES,
    )


def loadable_rows(arrivals: DataFrame) -> DataFrame:
    """Rows of data objects, geoid padded; every other value as landed."""
    return (
        arrivals.where(is_loadable_object("object_name"))
        .withColumn("geoid", pad_geoid("geoid"))
        .select(schemas.WEATHER_TABLE_NAMES)
    )


def start_weather_load(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading landed weather files into ``table`` (Parquet, partitioned by date)."""
    rows = loadable_rows(arrivals_stream(spark, landing, max_files_per_trigger))
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def read_loaded_weather(spark: SparkSession, table: str) -> DataFrame:
    """The weather table as the file sink committed it."""
    return spark.read.parquet(table).select(schemas.WEATHER_TABLE_NAMES)
