"""Approximate deciles, landing and enrichment reruns, county files and forecast bodies."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from pyspark.sql import functions as F

from emberline import schemas
from emberline.operators import reports as RP
from emberline.operators import spatial as S
from emberline.plans import fires, risk
from emberline.sources import files as FS


def test_deciles_are_scores_within_rank_tolerance(spark, data_root):
    report = risk.risk_refresh(spark, f"{data_root}/sf0.001")
    scores = {}
    for r in report.where(F.col("risk_index").isNotNull()).collect():
        scores.setdefault(r["date"], []).append(r["risk_index"])
    got = RP.risk_quantiles_by_day(report).collect()
    assert {r["date"] for r in got} == set(scores)
    for r in got:
        values = sorted(scores[r["date"]])
        n = len(values)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["risk_index"]]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)
    assert len(got) == 9 * len(scores)


def test_landing_round_trip_keeps_values(spark, scratch):
    # Made-up detection rows with awkward text and numbers for the round trip.
    rows = [
        (30.0, -100.0, float("nan"), 0.4, 0.4, dt.date(2024, 7, 1), "0101", "N", "VIIRS", "", "2.0NRT", float("inf"), 1.0, "D", "VIIRS_SNPP_NRT", dt.date(2024, 7, 1)),
        (None, -100.0, 300.0, 0.4, 0.4, None, "0102", None, "VIIRS", " n", "2.0NRT", 290.0, None, "N", "VIIRS_SNPP_NRT", dt.date(2024, 7, 1)),
        (30.0, -100.0, 300.0, 0.4, 0.4, dt.date(2024, 7, 1), "0103", "N20", "VIIRS", "h ", '2.0,"NRT"', 290.0, 2.0, "D", "VIIRS_NOAA20_NRT", dt.date(2024, 7, 2)),
        (60.0, -100.0, 300.0, 0.4, 0.4, dt.date(2024, 7, 1), "0104", "N20", "VIIRS", "h", "2.0NRT", 290.0, 2.0, "D", "VIIRS_NOAA20_NRT", dt.date(2024, 7, 2)),
    ]
    df = spark.createDataFrame(rows, schemas.DETECTION_SCHEMA)
    fires.land_detections(df, f"{scratch}/landing", "all")
    back = FS.read_landed_detections(spark, f"{scratch}/landing").collect()
    expected = [r for r in rows if r[0] != 60.0]
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, expected))
    assert os.path.isdir(f"{scratch}/landing/run_date=2024-07-02/source=VIIRS_NOAA20_NRT")


def test_enrichment_rerun_replaces_only_its_day(spark, scratch):
    box = [(-101.0, 29.0), (-99.0, 29.0), (-99.0, 33.0), (-101.0, 33.0), (-101.0, 29.0)]
    b = spark.createDataFrame(
        [(1, {"GEOID": "01001"}, [[box]])],
        "feature_no bigint, properties map<string,string>, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    index = S.build_county_index(b, f"{scratch}/index")

    def det(lat, day):
        return (lat, -100.0, 300.0, 0.4, 0.4, day, "0101", "N", "VIIRS", "h", "2.0NRT", 290.0, 1.0, "D", "VIIRS_SNPP_NRT", day)

    d1, d2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    landing, enriched = f"{scratch}/landing", f"{scratch}/enriched"
    first = spark.createDataFrame([det(30.0, d1), det(31.0, d2)], schemas.DETECTION_SCHEMA)
    fires.land_detections(first, landing, "all")
    fires.enrich_run_days(spark, landing, index, enriched, "all", f"{scratch}/work")
    assert FS.read_enriched_detections(spark, enriched).count() == 2
    # Day 2 lands again with no rows inside the landing box: its folder empties, day 1 stays.
    fires.land_detections(spark.createDataFrame([det(80.0, d2)], schemas.DETECTION_SCHEMA), landing, [d2])
    assert FS.read_landed_detections(spark, landing).count() == 1
    fires.enrich_run_days(spark, landing, index, enriched, [d2], f"{scratch}/work2")
    out = FS.read_enriched_detections(spark, enriched).collect()
    assert [(r["run_date"], r["county_geoid"]) for r in out] == [(d1, "01001")]


def test_geojson_boundaries(spark, scratch):
    from emberline.operators import boundaries as B

    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"GEOID": "01001", "ALAND": 12},
             "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]}},
            {"type": "Feature", "properties": {"geoid": "06037"},
             "geometry": {"type": "MultiPolygon", "coordinates": [[[[10, 0], [11, 0], [11, 1], [10, 0]]], [[[20, 0], [21, 0], [21, 1], [20, 0]]]]}},
            {"type": "Feature", "properties": {"GEOID": "99999"}, "geometry": None},
        ],
    }
    path = f"{scratch}/counties.geojson"
    with open(path, "w") as f:
        json.dump(collection, f)
    b = FS.read_geojson_boundaries(spark, path)
    catalog = {r["feature_no"]: r for r in B.boundary_catalog(b).collect()}
    assert (catalog[0]["geoid"], catalog[0]["n_parts"], catalog[0]["n_rings"], catalog[0]["n_vertices"]) == ("01001", 1, 2, 10)
    assert (catalog[1]["geoid"], catalog[1]["n_parts"], catalog[1]["min_x"], catalog[1]["max_x"]) == ("06037", 2, 10.0, 21.0)
    assert {r["feature_no"]: r["reason"] for r in B.boundary_rejects(b).collect()} == {2: "empty_geometry"}
    assert b.where("feature_no = 0").first()["properties"]["ALAND"] == "12"
