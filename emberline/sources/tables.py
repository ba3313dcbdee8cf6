"""Readers of the stored tables, with declared column order and types.

Each reader takes the folder that holds the tables as ``<name>.parquet``.
Reading through here keeps scans pruned to the columns a job uses: every
reader returns a lazy DataFrame and Catalyst pushes projections and filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline import schemas
from emberline.functions.columns import finite_or_null


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detections as landed: 16 columns, values unchanged (NaN stays NaN)."""
    df = read_table(spark, root, "detections")
    return df.select(
        [F.col(n).cast(t).alias(n) for n, t in schemas.DETECTION_COLUMNS]
    )


def clean_detections(df: DataFrame) -> DataFrame:
    """Read NaN and infinite numbers as NULL; every other value stays."""
    out = []
    for name, dtype in schemas.DETECTION_COLUMNS:
        if dtype.typeName() == "double":
            out.append(finite_or_null(name).alias(name))
        else:
            out.append(F.col(name))
    extra = [c for c in df.columns if c not in schemas.DETECTION_NAMES]
    return df.select(out + extra)


def read_weather(spark: SparkSession, root: str) -> DataFrame:
    """The weather table: landed object, arrival time and the twelve file columns."""
    df = read_table(spark, root, "weather")
    return df.select(
        F.col("object_name").cast("string"),
        F.col("landed_at").cast("timestamp"),
        *[F.col(n).cast(t).alias(n) for n, t in schemas.WEATHER_FILE_COLUMNS],
    )


def read_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gazetteer")


def read_boundaries(spark: SparkSession, root: str, release: str = "boundaries") -> DataFrame:
    """County boundary features; ``release`` names the table, such as ``boundaries_earlier``."""
    return read_table(spark, root, release).select(
        F.col("feature_no").cast("bigint"), "properties", "geometry"
    )


def read_forecast_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_responses")


def read_landed_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_objects")
