"""Landing reruns, text with line breaks, file names and large values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberline import config, schemas
from emberline.functions.columns import pad_geoid, resolve_run_date
from emberline.operators import detections as D
from emberline.plans import fires
from emberline.session import path_exists
from emberline.sources import files as FS

DAY = dt.date(2024, 7, 1)


def detection(spark, **changes):
    row = dict.fromkeys(schemas.DETECTION_NAMES)
    row |= {
        "latitude": 40.0,
        "longitude": -100.0,
        "acq_date": DAY,
        "run_date": DAY,
        "source": config.DETECTION_FEEDS[0],
        "version": "1",
    } | changes
    schema = spark.createDataFrame([], schemas.DETECTION_FILE_SCHEMA).withColumn("run_date", F.lit(None).cast("date")).withColumn(
        "source", F.lit("")
    )
    return spark.createDataFrame([tuple(row[c] for c in schema.columns)], schema.schema).select(schemas.DETECTION_NAMES)


def test_text_with_a_line_break_stays_one_row(spark, scratch):
    fires.land_detections(detection(spark, version="made\nup"), scratch, [DAY])
    assert [r["version"] for r in FS.read_landed_detections(spark, scratch).collect()] == ["made\nup"]


def test_landing_again_without_rows_empties_the_feed(spark, scratch):
    rows = detection(spark)
    fires.land_detections(rows, scratch, [DAY])
    assert FS.read_landed_detections(spark, scratch).count() == 1
    fires.land_detections(rows.where("false"), scratch, [DAY])
    assert FS.read_landed_detections(spark, scratch).count() == 0


def test_a_huge_measure_does_not_stop_the_summary(spark):
    rows = spark.createDataFrame([("01001", DAY, 300.0, 1e25), ("01001", DAY, 302.0, 3e25)], "geoid string, date date, bright_ti4 double, frp double")
    row = D.county_day_fires(rows).first()
    assert (row["num_fires"], row["avg_bright"], row["avg_frp"]) == (2, 301.0, 2e25)


def test_long_ids_are_not_cut(spark):
    ids = spark.createDataFrame([("1001",), ("123456",), (None,)], "id string")
    assert [r[0] for r in ids.select(pad_geoid("id")).collect()] == ["01001", "123456", None]


def test_weather_file_names_keep_spaces_and_signs(spark, scratch):
    folder = f"{scratch}/land ing"
    line = ",".join(schemas.WEATHER_FILE_NAMES) + "\n" + "1001,made up" + "," * (len(schemas.WEATHER_FILE_NAMES) - 2) + "\n"
    import os

    os.makedirs(f"{folder}/2024-01-01")
    with open(f"{folder}/2024-01-01/my +file.csv", "w") as file:
        file.write(line)
    assert [r["object_name"] for r in FS.read_weather_csv(spark, folder).collect()] == ["2024-01-01/my +file.csv"]


def test_a_damaged_store_raises_and_is_left_alone(spark, scratch):
    rows = spark.createDataFrame(
        [("01001", DAY, DAY, "120" + "0", "N20", "h", 300.0, 1.0, 40.0, -100.0)],
        "geoid string, acq_date date, run_date date, acq_time string, satellite string, confidence string, bright_ti4 double, frp double, latitude double, longitude double",
    )
    keys = f"{scratch}/store/keys"
    spark.createDataFrame([("not a table",)], "value string").write.text(keys)
    assert path_exists(spark, keys)
    before = spark.read.text(keys).collect()
    with pytest.raises(Exception):
        fires.merge_fire_summary(rows, f"{scratch}/store", f"{scratch}/work")
    assert spark.read.text(keys).collect() == before


def test_merging_adds_new_detections_and_leaves_stored_ones_alone(spark, scratch):
    schema = "county_geoid string, acq_date date, confidence string, bright_ti4 double, frp double, latitude double, longitude double"
    first = [("01001", DAY, "h", 300.0, 1.0, 40.0, -100.0), (None, DAY, "h", 300.0, 1.0, None, -100.0)]
    later = first + [("01001", DAY, "h", 320.0, 3.0, 41.0, -100.0), ("01003", DAY, "n", 310.0, 2.0, 42.0, -100.0)]
    stored = []
    for i, rows in enumerate((first, later, later)):
        fires.merge_fire_summary(spark.createDataFrame(rows, schema), f"{scratch}/store", f"{scratch}/work{i}")
        stored.append(set(spark.read.parquet(f"{scratch}/store/keys").inputFiles()))
    assert stored[0] < stored[1] == stored[2]
    assert spark.read.parquet(f"{scratch}/store/keys").count() == 4
    summary = spark.read.parquet(f"{scratch}/store/summary").collect()
    assert {(r["geoid"], r["num_fires"], r["avg_bright"], r["avg_frp"]) for r in summary} == {
        ("01001", 2, 310.0, 2.0), (None, 1, 300.0, 1.0), ("01003", 1, 310.0, 2.0)
    }
    assert len(summary) == 3


@pytest.mark.parametrize("missing", [None, ""])
def test_run_day_left_out_is_yesterday_in_utc(missing):
    before = dt.datetime.now(dt.timezone.utc).date()
    found = resolve_run_date(missing)
    after = dt.datetime.now(dt.timezone.utc).date()
    assert before - dt.timedelta(days=1) <= found <= after - dt.timedelta(days=1)


def test_run_day_must_be_a_real_date():
    assert resolve_run_date("2024-07-01") == resolve_run_date(DAY) == DAY
    for wrong in ("2024-02-30", "07/01/2024", "today"):
        with pytest.raises(ValueError):
            resolve_run_date(wrong)
