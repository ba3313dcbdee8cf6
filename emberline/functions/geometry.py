"""Planar geometry as Spark column expressions over edge structs.

An edge is a struct ``(x1, y1, x2, y2)``; x is longitude and y latitude, in
degrees, with no projection. Everything here is a built-in expression
(arithmetic, ``CASE``, higher-order array functions), evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subtracted from the crossing count when the point lies on an edge, so a
# single negative sum marks "on the boundary" (never contained).
ON_EDGE_MARK = -(1 << 40)

# Distances closer than this count as equal when picking the nearest county.
DISTANCE_TIE = 1e-12


def orientation(e: Column, px: Column, py: Column) -> Column:
    """Twice the signed area of (edge start, edge end, point); 0 when collinear."""
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def on_segment(e: Column, px: Column, py: Column) -> Column:
    return (
        (orientation(e, px, py) == F.lit(0.0))
        & (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"]))
    )


def crossing_code(e: Column, px: Column, py: Column) -> Column:
    """1 when a ray from the point towards +x crosses the edge, ON_EDGE_MARK when the
    point is on the edge, else 0.

    The edge's y-range is half-open, so a ray through a vertex counts once and a
    horizontal edge never counts. The side test uses the same orientation as the
    on-edge test, so the two never disagree.
    """
    o = orientation(e, px, py)
    straddles = (e["y1"] > py) != (e["y2"] > py)
    upward = e["y2"] > e["y1"]
    return (
        F.when(on_segment(e, px, py), F.lit(ON_EDGE_MARK))
        .when(straddles & upward & (o > F.lit(0.0)), F.lit(1).cast("long"))
        .when(straddles & ~upward & (o < F.lit(0.0)), F.lit(1).cast("long"))
        .otherwise(F.lit(0).cast("long"))
    )


def contains(edges: Column, px: Column, py: Column) -> Column:
    """True when the point lies strictly inside the area bounded by ``edges``
    (even-odd rule over every ring; on an edge is outside)."""
    total = F.aggregate(
        edges, F.lit(0).cast("long"), lambda acc, e: acc + crossing_code(e, px, py)
    )
    return (total > F.lit(0)) & ((total % F.lit(2)) == F.lit(1))


def segment_distance(e: Column, px: Column, py: Column) -> Column:
    """Euclidean distance from the point to the closed segment."""
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = F.when(
        len2 > F.lit(0.0),
        F.greatest(
            F.lit(0.0),
            F.least(F.lit(1.0), ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / len2),
        ),
    ).otherwise(F.lit(0.0))
    qx = e["x1"] + t * dx
    qy = e["y1"] + t * dy
    return F.hypot(px - qx, py - qy)


def nearest_of(candidates: Column) -> tuple[Column, Column]:
    """(distance, geoid) of the nearest entry of an array of ``(d, geoid)`` structs;
    the smallest geoid among entries within DISTANCE_TIE of the least distance."""
    dmin = F.array_min(F.transform(candidates, lambda s: s["d"]))
    geoid = F.array_min(
        F.transform(
            F.filter(candidates, lambda s: s["d"] <= dmin + F.lit(DISTANCE_TIE)),
            lambda s: s["g"],
        )
    )
    return dmin, geoid


def box_min_distance(px: Column, py: Column, x0, y0, x1, y1) -> Column:
    """Distance from the point to an axis-aligned box (0 inside)."""
    dx = F.greatest(x0 - px, F.lit(0.0), px - x1)
    dy = F.greatest(y0 - py, F.lit(0.0), py - y1)
    return F.hypot(dx, dy)


def box_max_distance(px: Column, py: Column, x0, y0, x1, y1) -> Column:
    """Distance from the point to the farthest corner of a box: no point of the box is farther."""
    dx = F.greatest(F.abs(px - x0), F.abs(px - x1))
    dy = F.greatest(F.abs(py - y0), F.abs(py - y1))
    return F.hypot(dx, dy)
