"""County assignment: hand-worked shapes, and random shapes against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberline.operators import boundaries as B
from emberline.operators import spatial as S

GEOM = "array<array<array<struct<x:double,y:double>>>>"
BOUNDARY_SCHEMA = f"feature_no bigint, properties map<string,string>, geometry {GEOM}"


def box(x0, y0, x1, y1):
    return [(float(x0), float(y0)), (float(x1), float(y0)), (float(x1), float(y1)), (float(x0), float(y1)), (float(x0), float(y0))]


def ring(*pts):
    return [(float(x), float(y)) for x, y in pts] + [(float(pts[0][0]), float(pts[0][1]))]


def hand_boundaries(spark):
    rows = [
        (1, {"GEOID": "01001"}, [[box(0, 0, 4, 4), box(1, 1, 2, 2)]]),
        (2, {"GEOID": "", "geoid": "01003"}, [[box(4, 0, 8, 4)]]),
        (3, {"GEOID": "06037"}, [[box(1.25, 1.25, 1.75, 1.75)], [box(10, 0, 11, 1)]]),
        (4, {"GEOID": "48201"}, [[ring((0, 6), (4, 6), (4, 7), (1, 7), (1, 10), (0, 10))]]),
        (5, {"NAME": "no id"}, [[box(20, 20, 21, 21)]]),
        (6, {"GEOID": "99999"}, []),
        (7, {"GEOID": "77777"}, None),
    ]
    return spark.createDataFrame(rows, BOUNDARY_SCHEMA)


# (longitude, latitude) -> expected county; from hand-worked geometry.
HAND_POINTS = [
    ((3.0, 3.0), "01001"),
    ((6.0, 2.0), "01003"),
    ((0.5, 7.0), "48201"),
    ((1.5, 1.5), "06037"),
    ((10.5, 0.5), "06037"),
    ((4.0, 2.0), "01001"),
    ((1.0625, 1.5), "01001"),
    ((3.0, 8.0), "48201"),
    ((9.5, 0.5), "06037"),
    ((20.5, 20.5), "01003"),
    ((None, 2.0), None),
]


def test_boundary_catalog_and_rejects(spark):
    b = hand_boundaries(spark)
    catalog = {r["feature_no"]: r for r in B.boundary_catalog(b).collect()}
    assert set(catalog) == {1, 2, 3, 4}
    assert catalog[2]["geoid"] == "01003"
    assert (catalog[1]["n_parts"], catalog[1]["n_rings"], catalog[1]["n_vertices"]) == (1, 2, 10)
    assert (catalog[3]["min_x"], catalog[3]["max_x"]) == (1.25, 11.0)
    rejects = {r["feature_no"]: r["reason"] for r in B.boundary_rejects(b).collect()}
    assert rejects == {5: "no_id", 6: "empty_geometry", 7: "empty_geometry"}


@pytest.mark.parametrize("cell", [None, 0.3, 7.0])
def test_hand_points(spark, scratch, cell):
    index = S.build_county_index(hand_boundaries(spark), f"{scratch}/index", cell_size=cell)
    pts = spark.createDataFrame(
        [(i, p[0], p[1]) for i, (p, _) in enumerate(HAND_POINTS)], "id int, longitude double, latitude double"
    )
    got = {r["id"]: r for r in S.locate_all(pts, index, f"{scratch}/far").collect()}
    for i, ((x, y), expected) in enumerate(HAND_POINTS):
        assert got[i]["_geoid"] == expected, (x, y, got[i])
    # Inside points carry no distance; fallbacks carry the distance to the nearest edge.
    assert got[0]["_kind"] == "inside" and got[0]["_distance"] is None
    assert got[5]["_kind"] == "fallback" and got[5]["_distance"] == 0.0
    assert got[6]["_distance"] == pytest.approx(0.0625)
    assert got[7]["_distance"] == pytest.approx(1.0)
    assert got[8]["_distance"] == pytest.approx(0.5)
    assert got[9]["_kind"] == "fallback" and got[9]["_distance"] == pytest.approx(20.70024, abs=1e-5)
    assert got[10]["_kind"] == "none" and got[10]["_distance"] is None


def test_assign_keeps_every_row(spark, scratch):
    index = S.build_county_index(hand_boundaries(spark), f"{scratch}/index")
    rows = [(3.0, 3.0), (3.0, 3.0), (None, None), (float("nan"), 1.0), (20.5, 20.5)]
    df = spark.createDataFrame(rows, "longitude double, latitude double").select(
        F.when(~F.isnan("longitude"), F.col("longitude")).alias("longitude"), "latitude"
    )
    out = S.assign_county(df, index, f"{scratch}/far").collect()
    assert len(out) == 5
    assert sorted((r["county_geoid"] or "") for r in out) == ["", "", "01001", "01001", "01003"]


def brute_force(polys, points):
    """Expected county per point: even-odd containment with on-edge exclusion, else the
    nearest edge (smallest id within 1e-12)."""
    edges = []
    for geoid, rings in polys:
        for r in rings:
            for (x1, y1), (x2, y2) in zip(r, r[1:] + r[:1]):
                if (x1, y1) != (x2, y2):
                    edges.append((geoid, x1, y1, x2, y2))
    g = np.array([e[0] for e in edges])
    x1, y1, x2, y2 = (np.array([e[i] for e in edges], dtype=float) for i in range(1, 5))
    out = []
    for px, py in points:
        o = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        on = (o == 0) & (px >= np.minimum(x1, x2)) & (px <= np.maximum(x1, x2)) & (py >= np.minimum(y1, y2)) & (py <= np.maximum(y1, y2))
        st_ = (y1 > py) != (y2 > py)
        cr = st_ & (((y2 > y1) & (o > 0)) | ((y2 <= y1) & (o < 0)))
        inside = sorted(gid for gid in set(g) if cr[g == gid].sum() % 2 == 1 and not on[g == gid].any())
        if inside:
            out.append(inside[0])
            continue
        dx, dy = x2 - x1, y2 - y1
        t = np.clip(((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy), 0, 1)
        d = np.hypot(px - (x1 + t * dx), py - (y1 + t * dy))
        out.append(sorted(set(g[d <= d.min() + 1e-12]))[0])
    return out


coord = st.integers(min_value=0, max_value=40).map(lambda v: v / 4.0)


@st.composite
def random_layout(draw):
    polys = []
    for k in range(draw(st.integers(1, 4))):
        n = draw(st.integers(3, 7))
        cx, cy = draw(coord), draw(coord)
        angles = sorted(draw(st.lists(st.floats(0, 2 * math.pi, allow_nan=False), min_size=n, max_size=n, unique=True)))
        radii = draw(st.lists(st.integers(1, 12).map(lambda v: v / 4.0), min_size=n, max_size=n))
        pts = [(round(cx + r * math.cos(a), 2), round(cy + r * math.sin(a), 2)) for a, r in zip(angles, radii)]
        polys.append((f"{k:05d}", [pts]))
    points = draw(st.lists(st.tuples(coord, coord), min_size=1, max_size=25))
    return polys, points


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(layout=random_layout(), cell=st.sampled_from([None, 0.5, 2.0]))
def test_random_shapes_match_brute_force(spark, scratch, layout, cell):
    polys, points = layout
    rows = [(i, {"GEOID": gid}, [[[(float(x), float(y)) for x, y in r + r[:1]] for r in rings]]) for i, (gid, rings) in enumerate(polys)]
    b = spark.createDataFrame(rows, BOUNDARY_SCHEMA)
    index = S.build_county_index(b, f"{scratch}/index-{abs(hash((str(layout), cell)))}", cell_size=cell)
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "id int, longitude double, latitude double")
    got = {r["id"]: r["_geoid"] for r in S.locate_all(df, index, f"{scratch}/far-{abs(hash((str(layout), cell)))}").collect()}
    expected = brute_force(polys, points)
    assert [got[i] for i in range(len(points))] == expected


def test_settled_cells_answer_for_all_their_points(spark, scratch):
    index = S.build_county_index(hand_boundaries(spark), f"{scratch}/index", cell_size=0.3)
    cells = index.cells.where("settled").select("_cx", "_cy", F.explode(F.array(F.lit(0.001), F.lit(0.5), F.lit(0.999))).alias("i"))
    points = cells.select(((F.col("_cx") + F.col("i")) * 0.3).alias("x"), ((F.col("_cy") + 1 - F.col("i")) * 0.3).alias("y"))
    assert points.count() > 900
    assert S.locate(points, index, "x", "y").where("_needs_far").count() == 0
    # the middle of a county has no borders to compare with
    middle = index.cells.where("_cx = 10 AND _cy = 10").first()
    assert (middle["whole"], middle["feats"], middle["near"]) == (["01001"], [], None)


def test_far_search_runs_once_for_the_points_of_a_cell(spark, scratch):
    polys = [("01001", [[(0, 0), (4, 0), (4, 4), (0, 4)]]), ("01003", [[(4, 0), (8, 0), (8, 4), (4, 4)]])]
    rows = [(i, {"GEOID": gid}, [[[(float(x), float(y)) for x, y in r + r[:1]] for r in rings]]) for i, (gid, rings) in enumerate(polys)]
    index = S.build_county_index(spark.createDataFrame(rows, BOUNDARY_SCHEMA), f"{scratch}/index", cell_size=0.5)
    # beyond the border between the two, so that the nearest county changes within the cell
    points = [(3.76 + i / 100, 10.01 + j / 100) for i in range(0, 48, 3) for j in range(0, 48, 3)] + [(1e300, -7.0), (-1e17, 2.0), (-2e17, 2.0)]
    df = spark.createDataFrame(points, "px double, py double")
    got = {(r["px"], r["py"]): r["geoid"] for r in S.far_nearest(df, index, f"{scratch}/far").collect()}
    near = points[:-3]
    assert [got[p] for p in near] == brute_force(polys, near)
    assert {got[p] for p in near} == {"01001", "01003"} and len(got) == len(points)
    # the points lie in two cells, the three very distant ones in two more
    assert spark.read.parquet(f"{scratch}/far/far_level_1").count() == 4


def test_nearest_county_looks_up_only_positions_that_no_county_surrounds(spark, scratch, monkeypatch):
    index = S.build_county_index(hand_boundaries(spark), scratch, 0.25)
    looked_up, locate = [], S.locate

    def watched(rows, *args):
        looked_up.append(rows.count())
        return locate(rows, *args)

    monkeypatch.setattr(S, "locate", watched)
    points = spark.createDataFrame([(3.1, 3.1), (6.1, 2.1), (9.5, 0.5), (9.5, 0.5), (None, 2.0)], "longitude double, latitude double")
    assert [tuple(r) for r in S.nearest_county(points, index, f"{scratch}/far").collect()] == [(9.5, 0.5, "06037", 0.5)]
    assert looked_up == [1]


def test_nearest_county_without_counties_keeps_positions(spark, scratch):
    index = S.build_county_index(hand_boundaries(spark).limit(0), scratch)
    points = spark.createDataFrame([(3.0, 3.0)], "longitude double, latitude double")
    assert [tuple(r) for r in S.nearest_county(points, index, f"{scratch}/far").collect()] == [(3.0, 3.0, None, None)]
