"""Lasting heat and fires beside a county, against brute force on made-up detections."""

from __future__ import annotations

import datetime as dt
import math
import random

from emberline.operators import spatial as S
from emberline.operators import surroundings as SU

QUALIFIED = "geoid string, date date, bright_ti4 double, confidence string, frp double, latitude double, longitude double"
BOUNDARIES = "feature_no long, properties map<string,string>, geometry array<array<array<struct<x:double,y:double>>>>"
START = dt.date(2024, 1, 1)


def test_static_heat_matches_brute_force(spark, scratch):
    draw = random.Random(4)
    spots = [(draw.uniform(-100.03, -99.97), draw.uniform(-0.03, 0.03)) for _ in range(150)]
    rows = {("01001", START + dt.timedelta(draw.randrange(90)), 330.0, "n", float(i % 3), y, x) for i, (x, y) in enumerate(spots)}
    # a chain exactly one distance apart, each spot with its own five dates, and a short dense fire
    rows |= {("01003", START + dt.timedelta(20 * d + k), 330.0, "n", 1.0, 10.0, 50 + k / 100) for k in range(4) for d in range(5)}
    rows |= {("01005", START + dt.timedelta(d), 330.0, "h", 1.0, 20.0, 50.0) for d in range(30)}
    rows |= {("01005", START, 330.0, "h", 1.0, None, 50.0), ("01005", START, 330.0, "h", 1.0, 20.0, None)}
    expected = set()
    placed = [r for r in rows if r[5] is not None and r[6] is not None]
    for r in placed:
        dates = {o[1] for o in placed if math.hypot(o[5] - r[5], o[6] - r[6]) <= 0.01 + 1e-9}
        if len(dates) >= 10 and (max(dates) - min(dates)).days >= 60:
            expected.add((*r, len(dates), min(dates), max(dates)))
    found = SU.static_heat_detections(spark.createDataFrame(list(rows), QUALIFIED), scratch).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert {r["geoid"] for r in found} == {"01001", "01003"}
    assert SU.static_heat_detections(spark.createDataFrame([], QUALIFIED), scratch).count() == 0


def test_search_for_static_heat_moves_each_detection_about_once(spark):
    draw = random.Random(5)
    rows = [("01001", START, 330.0, "n", 1.0, draw.uniform(-2, 2), draw.uniform(-2, 2)) for _ in range(2000)]
    dealt = SU.dealt_into_tiles(spark.createDataFrame(rows, QUALIFIED), 0.007)
    assert len(rows) < dealt.count() < 1.5 * len(rows)


def test_fires_near_county_by_hand(spark, scratch):
    def square(no, geoid, x0, y0, x1, y1):
        ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
        return no, {"GEOID": geoid}, [[ring]]

    # two neighbours, one apart, and a large one that overlaps the first
    features = [square(1, "01001", 0.0, 0.0, 1.0, 1.0), square(2, "01003", 1.0, 0.0, 2.0, 1.0), square(3, "01005", 2.5, 0.0, 3.5, 1.0), square(4, "01007", -2.0, -2.0, 0.5, 3.0)]
    boundaries = spark.createDataFrame(features, BOUNDARIES)
    index = S.build_county_index(boundaries, f"{scratch}/index")

    def fire(geoid, x, y, day=0, frp=1.0):
        return geoid, START + dt.timedelta(day), 330.0, "n", frp, y, x

    rows = [
        fire("01003", 1.2, 0.5),  # exactly in reach of 01001
        fire("01003", 1.2, 0.5, frp=2.0),
        fire("01003", 1.21, 0.5, 1),  # just out of reach
        fire("01001", 1.0, 0.5, 2),  # on the border
        fire("01001", 0.1, 0.5, 3),  # also inside 01007, far from its edges
        fire("01005", 2.3, 0.5, 3),  # between two counties
        fire("01003", None, 0.5),
    ]
    found = {(r["geoid"], (r["date"] - START).days): tuple(r)[2:] for r in SU.fires_near_county(spark.createDataFrame(rows, QUALIFIED), boundaries, index, scratch).collect()}
    near = {k: (v[0], round(v[1], 9), v[2], v[3]) for k, v in found.items()}
    assert near == {
        ("01001", 0): (2, 0.2, ["01003"], 0),
        ("01003", 2): (1, 0.0, ["01001"], 0),
        ("01007", 3): (1, 0.0, ["01001"], 0),
    }


def test_fires_meet_few_edges_of_a_winding_border(spark, scratch):
    coast = [(1 + 0.05 * math.sin(k), k / 1000) for k in range(1001)]
    ring = [(0.0, 0.0), *coast, (0.0, 1.0), (0.0, 0.0)]
    boundaries = spark.createDataFrame([(1, {"GEOID": "01001"}, [[ring]])], BOUNDARIES)
    index = S.build_county_index(boundaries, f"{scratch}/index")
    draw = random.Random(6)
    spots = [(draw.uniform(1.06, 1.3), draw.uniform(0.1, 0.9)) for _ in range(200)]
    positions = spark.createDataFrame(spots, "longitude double, latitude double")
    found = {(r["longitude"], r["latitude"]): r["distance"] for r in SU.county_distances(positions, boundaries, index, scratch).collect()}

    def to_edge(x, y, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        t = max(0.0, min(1.0, ((x - a[0]) * dx + (y - a[1]) * dy) / (dx * dx + dy * dy)))
        return math.hypot(x - a[0] - t * dx, y - a[1] - t * dy)

    expected = {(x, y): min(to_edge(x, y, a, b) for a, b in zip(ring, ring[1:])) for x, y in spots}
    expected = {p: d for p, d in expected.items() if d <= 0.2 + 1e-9}
    assert found.keys() == expected.keys() and 50 < len(found) < 200
    assert all(abs(found[p] - d) < 1e-12 for p, d in expected.items())
    # over 400 edges are in reach of each
    around = spark.read.parquet(f"{scratch}/borders_around")
    assert max(r["count"] for r in around.groupBy("_sx", "_sy").count().collect()) < 150
