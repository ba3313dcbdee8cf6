"""The risk index on hand-worked county-days, with the variants that expose its rules."""

from __future__ import annotations

import datetime as dt

import pytest

from emberline import schemas
from emberline.operators import detections as D
from emberline.operators import risk as R
from emberline.operators import weather as W

WEATHER = ", ".join(
    ["geoid string", "county string", "state string", "lat double", "lon double", "date date"]
    + [f"{m} double" for m in schemas.WEATHER_MEASURES]
)
ENRICHED = "county_geoid string, acq_date date, bright_ti4 double, confidence string, frp double, latitude double, longitude double"
JUL1, JUL2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)


def weather_rows(rain_06037=1.0, extra=()):
    # geoid, county, state, lat, lon, date, temp max, temp min, rain, wind, gusts, sunshine
    rows = [
        ("01001", "A", "AL", 1.0, 1.0, JUL1, 100.0, 60.0, 0.0, 10.0, 40.0, 40000.0),
        ("01001", "A", "AL", 1.0, 1.0, JUL1, 100.0, 60.0, 0.0, 10.0, 40.0, 40000.0),
        ("01003", "B", "AL", 2.0, 2.0, JUL1, 80.0, 50.0, 0.5, 8.0, 20.0, 20000.0),
        ("06037", "C", "CA", 3.0, 3.0, JUL1, 60.0, 40.0, rain_06037, 5.0, 10.0, 0.0),
        ("01001", "A", "AL", 1.0, 1.0, JUL2, None, 50.0, 0.0, 9.0, 25.0, 30000.0),
    ]
    return rows + list(extra)


DETECTIONS = [
    ("01001", JUL1, 340.0, "h", 30.0, 1.0, 1.0),
    ("01001", JUL1, 340.0, "h", 30.0, 1.0, 1.0),
    ("01001", JUL1, 320.0, "n", 10.0, 1.1, 1.1),
    ("01003", JUL1, 300.0, "M", 5.0, 2.0, 2.0),
    ("01003", JUL1, 360.0, "l", 99.0, 2.1, 2.1),
    ("01003", JUL1, 360.0, "N", 99.0, 2.2, 2.2),
    ("01003", JUL1, 360.0, "H", None, 2.3, 2.3),
    ("01001", JUL2, 310.0, "H", 8.0, 1.2, 1.2),
    ("48201", JUL1, 367.0, "h", 500.0, 9.0, 9.0),
    (None, JUL1, 330.0, "h", 7.0, 9.5, 9.5),
]


def report(spark, weather):
    w = W.weather_distinct(spark.createDataFrame(weather, WEATHER))
    fires = D.county_day_fires(D.qualified_detections(spark.createDataFrame(DETECTIONS, ENRICHED)))
    return R.risk_report(R.weather_fire_join(w, fires))


def by_key(rows):
    out = {}
    for r in rows:
        out.setdefault((r["geoid"], r["date"]), []).append(r)
    return out


def test_hand_worked_report(spark):
    rows = report(spark, weather_rows()).collect()
    assert len(rows) == 4
    got = by_key(rows)
    a = got[("01001", JUL1)][0]
    assert (a["num_fires"], a["avg_bright"], a["avg_frp"]) == (2, 330.0, 20.0)
    assert a["risk_index"] == pytest.approx(0.6)
    b = got[("01003", JUL1)][0]
    assert (b["num_fires"], b["avg_bright"], b["avg_frp"]) == (1, 300.0, 5.0)
    assert b["risk_index"] == pytest.approx(0.1746)
    c = got[("06037", JUL1)][0]
    assert c["num_fires"] is None and c["risk_index"] is None
    d = got[("01001", JUL2)][0]
    assert d["num_fires"] == 1 and d["risk_index"] is None


def test_constant_feature_nulls_every_score(spark):
    no_rain = [r[:8] + (0.0,) + r[9:] for r in weather_rows()]
    assert all(r["risk_index"] is None for r in report(spark, no_rain).collect())


def test_second_forecast_gets_its_own_row(spark):
    extra = [("01003", "B", "AL", 2.0, 2.0, JUL1, 80.0, 50.0, 0.5, 9.0, 20.0, 20000.0)]
    rows = report(spark, weather_rows(extra=extra)).collect()
    assert len(rows) == 5
    scores = sorted(r["risk_index"] for r in rows if r["geoid"] == "01003")
    assert scores == [pytest.approx(0.1746), pytest.approx(0.1746)]


def test_new_extreme_rescales_other_rows(spark):
    got = by_key(report(spark, weather_rows(rain_06037=2.0)).collect())
    assert got[("01003", JUL1)][0]["risk_index"] == pytest.approx(0.2246)


def test_ranges_count_fire_free_rows_as_zero(spark):
    w = W.weather_distinct(spark.createDataFrame(weather_rows(), WEATHER))
    fires = D.county_day_fires(D.qualified_detections(spark.createDataFrame(DETECTIONS, ENRICHED)))
    ranges = R.feature_ranges(R.weather_fire_join(w, fires)).first()
    assert (ranges["min_num_fires"], ranges["max_num_fires"]) == (0, 2)
    assert (ranges["min_avg_frp"], ranges["max_avg_frp"]) == (0.0, 20.0)
    assert (ranges["min_avg_bright"], ranges["max_avg_bright"]) == (0.0, 330.0)
    assert (ranges["min_temp_max_f"], ranges["max_temp_max_f"]) == (60.0, 100.0)


def test_scores_stay_in_range(spark):
    for r in report(spark, weather_rows()).collect():
        if r["risk_index"] is not None:
            assert -0.3 <= r["risk_index"] <= 0.7


def test_repeated_input_rows_leave_report_unchanged(spark, data_root):
    from pyspark.sql import functions as F

    from emberline.operators import spatial as S
    from emberline.session import checkpoint_root
    from emberline.sources import tables as T

    tables = f"{data_root}/sf0.001"
    index = S.county_index(T.read_boundaries(spark, tables), checkpoint_root(spark))
    detections = D.landed_detections(T.read_detections(spark, tables))
    weather = W.loadable_weather(T.read_weather(spark, tables))

    def build(det, wea):
        enriched = S.assign_county(T.clean_detections(det), index, f"{checkpoint_root(spark)}/repeat-far")
        fires = D.county_day_fires(D.qualified_detections(enriched))
        return sorted(map(tuple, R.risk_report(R.weather_fire_join(W.weather_distinct(wea), fires)).collect()), key=repr)

    base = build(detections, weather)
    repeated = build(
        detections.unionByName(detections.where(F.xxhash64(*detections.columns) % 3 == 0)),
        weather.unionByName(weather.where(F.xxhash64("geoid", "date") % 2 == 0)),
    )
    assert repeated == base
    scores = [r[-1] for r in base if r[-1] is not None]
    assert scores and all(-0.3 <= s <= 0.7 for s in scores)
