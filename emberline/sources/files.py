"""Landed files: readers and writers of raw detection feeds, enriched detections,
weather CSV files, county files and the gazetteer text file.

CSV is read with declared types and checked against its header by name
(``enforceSchema=False``), so a reordered file fails instead of binding
columns by position. Text values are written and read without trimming.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline import schemas
from emberline.functions.columns import file_path

# CSV options that keep values exactly: no whitespace trimming, NULL as an
# empty field, an empty string quoted, NaN and infinities spelled out. On read,
# only an unquoted empty field is NULL (Spark turns a field equal to the NULL
# marker into NULL, so the marker must differ from the empty string).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "escape": '"',
    "mode": "PERMISSIVE",
    "multiLine": "true",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def _dates(run_dates: Iterable[dt.date | str]) -> list[str]:
    return sorted({str(d) for d in run_dates})


# Raw detection landing ------------------------------------------------------


def write_landed_detections(landed: DataFrame, root: str) -> None:
    """Store rows as raw CSV under ``run_date=D/source=FEED``; each (run day, feed)
    present in ``landed`` replaces its folder, every other folder stays.

    Rows are rebalanced by run day and feed before writing: each group goes to
    few tasks (few files), and adaptive execution splits a hot group.
    """
    (
        landed.select(schemas.DETECTION_NAMES)
        .hint("rebalance", "run_date", "source")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("run_date", "source")
        .csv(root)
    )


def write_empty_landing_groups(spark: SparkSession, root: str, groups) -> None:
    """Replace the folders of (run day, feed) groups that now land no rows with an empty file."""
    for day, source in groups:
        spark.createDataFrame([], schemas.DETECTION_FILE_SCHEMA).coalesce(1).write.mode("overwrite").options(
            **CSV_WRITE_OPTIONS
        ).csv(f"{root}/run_date={day}/source={source}")


def read_landed_detections(
    spark: SparkSession, root: str, run_dates: Iterable[dt.date | str] | None = None
) -> DataFrame:
    """Raw feed files with declared types; ``run_date`` and ``source`` come from the folders."""
    schema = T.StructType(
        list(schemas.DETECTION_FILE_SCHEMA.fields)
        + [T.StructField("run_date", T.DateType()), T.StructField("source", T.StringType())]
    )
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("basePath", root).csv(root)
    if run_dates is not None:
        df = df.where(F.col("run_date").isin(_dates(run_dates)))
    return df.select(schemas.DETECTION_NAMES)


# Enriched detections --------------------------------------------------------


def write_enriched_days(
    enriched: DataFrame, root: str, run_dates: Iterable[dt.date | str], days_with_rows: Iterable[dt.date | str]
) -> None:
    """Replace the Parquet folder of each run day in ``run_dates``.

    Days with rows are replaced in one partitioned write, rebalanced by run day
    so each day lands in few files and a hot day is split; a requested day with
    no rows is overwritten with an empty file, so that a rerun always replaces
    the day as a whole.
    """
    (
        enriched.select(schemas.ENRICHED_DETECTION_NAMES)
        .hint("rebalance", "run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(root)
    )
    spark = enriched.sparkSession
    empty_schema = T.StructType([f for f in schemas.ENRICHED_DETECTION_SCHEMA.fields if f.name != "run_date"])
    for day in sorted(set(_dates(run_dates)) - set(_dates(days_with_rows))):
        spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(f"{root}/run_date={day}")


def read_enriched_detections(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.schema(
        T.StructType(
            [f for f in schemas.ENRICHED_DETECTION_SCHEMA.fields if f.name != "run_date"]
            + [T.StructField("run_date", T.DateType())]
        )
    ).parquet(root)
    return df.select(schemas.ENRICHED_DETECTION_NAMES)


# Weather CSV files ----------------------------------------------------------


def write_weather_csv(rows: DataFrame, root: str) -> None:
    """One CSV file per run day under ``run_date=D/``: header and the twelve weather
    columns, NULL as an empty field. A run day present in ``rows`` replaces its folder."""
    (
        rows.select("run_date", *schemas.WEATHER_FILE_NAMES)
        .repartition("run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("run_date")
        .csv(root)
    )


def read_weather_csv_by_run_day(spark: SparkSession, root: str) -> DataFrame:
    """Weather CSV files written per run day, with ``run_date`` from their folder."""
    schema = T.StructType(list(schemas.WEATHER_FILE_SCHEMA.fields) + [T.StructField("run_date", T.DateType())])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(root)


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Weather CSV files with declared types (geoid stays text), plus ``object_name``,
    the file's path relative to ``path``."""
    base = path.rstrip("/")
    df = (
        spark.read.schema(schemas.WEATHER_FILE_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(base)
    )
    return df.select(
        F.regexp_replace(file_path(), r"^.*?" + _path_suffix_pattern(base), "").alias("object_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *schemas.WEATHER_FILE_NAMES,
    )


def _path_suffix_pattern(base: str) -> str:
    import re

    tail = base.split("://", 1)[-1]
    return re.escape(tail) + "/"


# County files ---------------------------------------------------------------


def write_counties_json(counties: DataFrame, path: str) -> None:
    """Write the county list as one JSON array of objects, in geoid order.

    The list is a bounded dimension (one row per county), so the array is
    assembled in a single task, the form forecast clients load.
    """
    objects = counties.select(
        "geoid", F.to_json(F.struct("geoid", "name", "state", "lat", "lon")).alias("j")
    )
    array = objects.agg(
        F.concat(
            F.lit("["),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("geoid", "j"))), lambda s: s["j"]), ",\n"),
            F.lit("]"),
        ).alias("value")
    )
    array.coalesce(1).write.mode("overwrite").text(path)


def read_counties_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.COUNTY_SCHEMA).option("multiLine", "true").json(path)


def write_counties_csv(counties: DataFrame, path: str) -> None:
    """Write the county list as one CSV file with a header and no index column."""
    counties.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_counties_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.COUNTY_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def read_gazetteer_text(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated gazetteer file, every column as text so ids keep their zeros."""
    return spark.read.option("sep", "\t").option("header", "true").csv(path)


# Boundary features ----------------------------------------------------------

_GEOJSON_SCHEMA = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)
_POINTS = T.ArrayType(T.ArrayType(T.DoubleType()))


def read_geojson_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """County boundaries from GeoJSON FeatureCollection files, in the boundary table's
    form: ``feature_no`` (counted on from file to file, by path), ``properties``, ``geometry`` as parts,
    rings and vertices. A Polygon becomes a one-part multipolygon; other geometry
    types read as an empty geometry. Each file is one bounded dimension document."""
    docs = spark.read.schema(_GEOJSON_SCHEMA).option("multiLine", "true").json(path).withColumn("file", F.col("_metadata.file_path"))
    sizes = docs.groupBy("file").agg(F.sum(F.greatest(F.size("features"), F.lit(0))).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    feats = docs.join(sizes.select("file", before.alias("before")), "file").select(
        "before", F.posexplode("features").alias("place", "f")
    )
    kind = F.col("f.geometry.type")
    raw = F.col("f.geometry.coordinates")

    def ring_of(points):
        return F.transform(points, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))

    polygon = F.from_json(raw, T.ArrayType(_POINTS))
    multi = F.from_json(raw, T.ArrayType(T.ArrayType(_POINTS)))
    geometry = (
        F.when(kind == "Polygon", F.array(F.transform(polygon, ring_of)))
        .when(kind == "MultiPolygon", F.transform(multi, lambda part: F.transform(part, ring_of)))
        .when(kind.isNotNull(), F.array().cast("array<array<array<struct<x:double,y:double>>>>"))
    )
    return feats.select(
        (F.col("before") + F.col("place")).cast("bigint").alias("feature_no"),
        F.col("f.properties").alias("properties"),
        geometry.cast("array<array<array<struct<x:double,y:double>>>>").alias("geometry"),
    )


def write_geojson_features(features: DataFrame, path: str) -> None:
    """Write each row as one GeoJSON feature per line: ``geometry`` (parts, rings, vertices) as a
    MultiPolygon, every other column as a property, NULLs included."""
    coordinates = F.transform(
        "geometry", lambda part: F.transform(part, lambda ring: F.transform(ring, lambda v: F.array(v["x"], v["y"])))
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[c for c in features.columns if c != "geometry"]).alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), coordinates.alias("coordinates")).alias("geometry"),
    )
    features.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value")).write.mode("overwrite").text(path)
