"""The weather streams, run over replayed arrivals with a restart, against reference SQL."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from emberline import schemas
from emberline.operators import spatial as S
from emberline.plans import fires
from emberline.plans import reference_sql as RS
from emberline.sources import tables as T
from emberline.streaming import arrivals
from emberline.streaming.fire_alerts import read_fire_alerts, start_fire_alerts
from tests.conftest import assert_same_rows, duck_tables

START = dt.date(2024, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loaded_weather_matches_sql(spark, data_root, folder):
    df = arrivals.weather_load_on_arrival(spark, f"{data_root}/{folder}")
    result = duck_tables(f"{data_root}/{folder}").execute(RS.WEATHER_LOAD_SQL)
    assert [c[0] for c in result.description] == df.columns
    assert_same_rows([tuple(r) for r in df.collect()], [tuple(r) for r in result.fetchall()])


def test_last_arrival_leaves_the_full_report(spark, data_root):
    df = arrivals.risk_refresh_on_arrival(spark, f"{data_root}/sf0.001")
    expected = duck_tables(f"{data_root}/sf0.001").execute(RS.RISK_REPORT_SQL).fetchall()
    # scores are rounded to 4 places; a sum within an error of a half may go either way
    assert_same_rows([tuple(r) for r in df.collect()], [tuple(r) for r in expected], tol=2e-4)


def test_arrival_time_does_not_depend_on_the_session_zone(spark, data_root):
    weather = T.read_weather(spark, f"{data_root}/sf0.001")
    want = sorted(map(str, arrivals.arrival_files(weather).select("object_name").collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted(map(str, arrivals.arrival_files(weather).select("object_name").collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_alerts_survive_a_repeated_batch_and_late_rows(spark, scratch):
    """Made-up detections: one county burns on days 0, 1, 9 and 16, so day 9 follows a week of quiet
    and day 16 does not. Each landing is streamed on its own, then the last batch runs once more."""
    ring = [(-100.0, 40.0), (-99.0, 40.0), (-99.0, 41.0), (-100.0, 41.0), (-100.0, 40.0)]
    boundaries = spark.createDataFrame(
        [(0, {"GEOID": "20001"}, [[ring]])],
        "feature_no long, properties map<string,string>, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    index = S.build_county_index(boundaries, f"{scratch}/index")

    def detection(day, frp, source="VIIRS_SNPP_NRT", confidence="n"):
        run_date = START + dt.timedelta(day)
        return (40.5, -99.5, 330.0, 1.0, 1.0, run_date, "0100", "N", "VIIRS", confidence, "2", 300.0, frp, "D", source, run_date)

    def stream(*rows):
        landed = spark.createDataFrame(list(rows), schemas.DETECTION_SCHEMA)
        fires.land_detections(landed, f"{scratch}/landing", "all")
        return alerts()

    def alerts():
        start_fire_alerts(spark, f"{scratch}/landing", index, f"{scratch}/store", f"{scratch}/checkpoint", scratch).awaitTermination()
        found = read_fire_alerts(spark, f"{scratch}/store").collect()
        return sorted(((r["run_date"] - START).days, r["detections"], r["max_frp"], r["quiet_since"]) for r in found)

    assert read_fire_alerts(spark, f"{scratch}/store").count() == 0
    assert stream(detection(0, 1.0), detection(0, 1.0), detection(1, 5.0), detection(2, 5.0, confidence="l")) == [(0, 1, 1.0, None)]
    second = START + dt.timedelta(1)
    assert stream(detection(9, 2.0)) == [(0, 1, 1.0, None), (9, 1, 2.0, second)]
    # another feed of the same run day lands later: the alert is not raised again, but its figures follow
    expected = [(0, 1, 1.0, None), (9, 2, 7.0, second)]
    assert stream(detection(9, 7.0, "VIIRS_NOAA20_NRT"), detection(16, 1.0)) == expected
    last = max(Path(f"{scratch}/checkpoint/commits").glob("[0-9]*"), key=lambda f: int(f.name))
    last.unlink()
    Path(f"{scratch}/checkpoint/commits/.{last.name}.crc").unlink(missing_ok=True)
    assert alerts() == expected
