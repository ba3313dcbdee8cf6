"""The county risk map on small made-up boundaries."""

from __future__ import annotations

import json
import math

from emberline.operators import maps as M
from emberline.plans import risk
from emberline.sources import files as FS
from emberline.sources import tables as T

BOUNDARIES = "feature_no long, properties map<string,string>, geometry array<array<array<struct<x:double,y:double>>>>"


def rings_of(rows):
    return {r["feature_no"]: [[[tuple(v) for v in ring] for ring in part] for part in r["geometry"]] for r in rows}


def test_neighbours_keep_one_shared_border(spark, scratch):
    # the border at x = 1 wiggles within the tolerance, but for a bay at y = 0.5
    shared = [(1.0, 0.0), (1.009, 0.25), (1.3, 0.5), (1.141, 0.75), (1.0, 1.0)]
    west = [(0.0, 0.0), *shared, (0.0, 1.0), (0.0, 0.5), (0.0, 0.0)]
    east = [(2.0, 0.0), (2.0, 1.0), *reversed(shared), (2.0, 0.0)]
    # a loop on its own that starts elsewhere than at its smallest vertex, with a hole too small to stay
    island = [(5.0, 0.5), (5.0, 1.0), (4.0, 1.0), (4.0, 0.0), (5.0, 0.0), (5.0, 0.5)]
    hole = [(4.5, 0.5), (4.504, 0.5), (4.504, 0.504), (4.5, 0.5)]
    speck = [(7.0, 0.0), (7.004, 0.0), (7.004, 0.004), (7.0, 0.0)]
    features = [
        (0, {"GEOID": "01001"}, [[west]]),
        (1, {"GEOID": "01003"}, [[east]]),
        (2, {"GEOID": "01005"}, [[island, hole], [speck]]),
        (3, {"GEOID": "01007"}, [[speck]]),
        (4, {"GEOID": ""}, [[west]]),
        (5, {"GEOID": "01009"}, []),
        (6, {"GEOID": "01011"}, [[[]]]),
    ]
    found = rings_of(M.simplified_boundaries(spark.createDataFrame(features, BOUNDARIES), scratch).collect())
    bay = [(1.0, 0.0), (1.009, 0.25), (1.3, 0.5), (1.0, 1.0)]
    assert found == {
        0: [[[(0.0, 0.0), *bay, (0.0, 1.0), (0.0, 0.0)]]],
        1: [[[(2.0, 0.0), (2.0, 1.0), *reversed(bay), (2.0, 0.0)]]],
        2: [[[(5.0, 1.0), (4.0, 1.0), (4.0, 0.0), (5.0, 0.0), (5.0, 1.0)]]],
        3: [],
        6: [],
    }


def test_map_has_no_gaps_and_is_readable_geojson(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    published = risk.county_risk_map(spark, tables)
    rows = published.collect()
    stored = {r["feature_no"]: r for r in T.read_boundaries(spark, tables).collect()}
    scores = {}
    for r in risk.risk_for_day(spark, tables).collect():
        scores[r["geoid"]] = max((s for s in (scores.get(r["geoid"]), r["risk_index"]) if s is not None), default=None)

    def edges(geometry):
        return {frozenset((tuple(a), tuple(b))) for part in geometry for ring in part for a, b in zip(ring, ring[1:]) if a != b}

    neighbours = {}
    for feature in (stored[r["feature_no"]] for r in rows):
        for a, b in map(tuple, edges(feature["geometry"])):
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)
    meeting_points = {v for v, around in neighbours.items() if len(around) != 2}
    fewer = 0
    for r in rows:
        before = {tuple(v) for part in stored[r["feature_no"]]["geometry"] for ring in part for v in ring}
        after = {tuple(v) for part in r["geometry"] for ring in part for v in ring}
        fewer += len(before) - len(after)
        lines = [tuple(e) for e in edges(r["geometry"])]
        assert r["risk_index"] == scores.get(r["geoid"])
        assert after <= before and (not after or before & meeting_points <= after or len(r["geometry"]) < len(stored[r["feature_no"]]["geometry"]))
        if len(r["geometry"]) == len(stored[r["feature_no"]]["geometry"]):
            assert all(min(distance(v, *line) for line in lines) <= M.TOLERANCE + 1e-8 for v in before)
    assert fewer > 0
    FS.write_geojson_features(published, f"{scratch}/map")
    written = [json.loads(line["value"]) for line in spark.read.text(f"{scratch}/map").collect()]
    assert {f["properties"]["feature_no"]: [[[tuple(v) for v in ring] for ring in part] for part in f["geometry"]["coordinates"]] for f in written} == rings_of(rows)
    assert all(set(f["properties"]) == {"feature_no", "geoid", "date", "risk_index"} for f in written)


def distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy)))
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def test_features_of_several_files_get_numbers_of_their_own(spark, scratch):
    def square(geoid, x):
        ring = [[x, 0], [x + 1, 0], [x + 1, 1], [x, 0]]
        return {"type": "Feature", "properties": {"GEOID": geoid}, "geometry": {"type": "Polygon", "coordinates": [ring]}}

    for name, features in (("a", [square("01001", 0), square("01003", 1)]), ("b", []), ("c", [square("02001", 5)])):
        with open(f"{scratch}/{name}.geojson", "w") as file:
            json.dump({"type": "FeatureCollection", "features": features}, file)
    read = FS.read_geojson_boundaries(spark, f"{scratch}/*.geojson").collect()
    assert sorted((r["feature_no"], r["properties"]["GEOID"]) for r in read) == [(0, "01001"), (1, "01003"), (2, "02001")]
