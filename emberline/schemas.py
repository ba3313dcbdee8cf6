"""Declared schemas of every table and file the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

DETECTION_COLUMNS = (
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("bright_ti4", T.DoubleType()),
    ("scan", T.DoubleType()),
    ("track", T.DoubleType()),
    ("acq_date", T.DateType()),
    ("acq_time", T.StringType()),
    ("satellite", T.StringType()),
    ("instrument", T.StringType()),
    ("confidence", T.StringType()),
    ("version", T.StringType()),
    ("bright_ti5", T.DoubleType()),
    ("frp", T.DoubleType()),
    ("daynight", T.StringType()),
    ("source", T.StringType()),
    ("run_date", T.DateType()),
)
DETECTION_SCHEMA = T.StructType([T.StructField(n, t) for n, t in DETECTION_COLUMNS])
DETECTION_NAMES = [n for n, _ in DETECTION_COLUMNS]

# A landed feed file holds every detection column but the two its folder names.
DETECTION_FILE_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in DETECTION_COLUMNS if n not in ("run_date", "source")]
)

ENRICHED_DETECTION_SCHEMA = T.StructType(
    list(DETECTION_SCHEMA.fields) + [T.StructField("county_geoid", T.StringType())]
)
ENRICHED_DETECTION_NAMES = DETECTION_NAMES + ["county_geoid"]

# The twelve columns of a weather CSV file, in file order.
WEATHER_FILE_COLUMNS = (
    ("geoid", T.StringType()),
    ("county", T.StringType()),
    ("state", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("date", T.DateType()),
    ("temp_max_f", T.DoubleType()),
    ("temp_min_f", T.DoubleType()),
    ("rain_sum_in", T.DoubleType()),
    ("wind_speed_max_mph", T.DoubleType()),
    ("wind_gusts_max_mph", T.DoubleType()),
    ("sunshine_duration_s", T.DoubleType()),
)
WEATHER_FILE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in WEATHER_FILE_COLUMNS])
WEATHER_FILE_NAMES = [n for n, _ in WEATHER_FILE_COLUMNS]

# The weather table: the landed object and its arrival time, then the file columns.
WEATHER_TABLE_NAMES = ["object_name", "landed_at"] + WEATHER_FILE_NAMES

WEATHER_MEASURES = [
    "temp_max_f",
    "temp_min_f",
    "rain_sum_in",
    "wind_speed_max_mph",
    "wind_gusts_max_mph",
    "sunshine_duration_s",
]

COUNTY_SCHEMA = T.StructType(
    [
        T.StructField("geoid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

FIRE_SUMMARY_NAMES = ["geoid", "date", "num_fires", "avg_bright", "avg_frp"]

REPORT_NAMES = [
    "date",
    "geoid",
    "temp_max_f",
    "temp_min_f",
    "rain_sum_in",
    "wind_speed_max_mph",
    "wind_gusts_max_mph",
    "sunshine_duration_s",
    "num_fires",
    "avg_bright",
    "avg_frp",
    "risk_index",
]
COMBINED_NAMES = REPORT_NAMES[:-1]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("geoid", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES],
        T.StructField("num_fires", T.LongType()),
        T.StructField("avg_bright", T.DoubleType()),
        T.StructField("avg_frp", T.DoubleType()),
        T.StructField("risk_index", T.DoubleType()),
    ]
)
