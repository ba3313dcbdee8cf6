"""Simplify county boundaries for a map, so that neighbours keep sharing their borders.

Simplifying each county alone would move the two copies of a shared border apart. So all edges
form one network, which is cut into borders where three or more edges meet. Each border is
simplified once, and every ring keeps those of its vertices that its borders kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.geometry import DISTANCE_TIE
from emberline.operators.boundaries import boundary_edges, valid_features
from emberline.operators.components import components
from emberline.session import materialize

TOLERANCE = 0.01

# Distances that exceed the tolerance by less than this are rounding errors.
TOLERANCE_MARGIN = 1e-9

GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"


def walk(edges: np.ndarray, nodes: set) -> list[tuple[float, float]]:
    """The vertices of one border in order, from its ``edges`` (x1, y1, x2, y2). It starts at one
    of ``nodes``, or at its smallest vertex if it is a loop without any; a loop ends where it starts."""
    around: dict = {}
    for x1, y1, x2, y2 in edges.tolist():
        around.setdefault((x1, y1), []).append((x2, y2))
        around.setdefault((x2, y2), []).append((x1, y1))
    here = start = min(nodes or around)
    path = [start]
    while around[here]:
        following = min(around[here])
        around[here].remove(following)
        around[following].remove(here)
        path.append(following)
        here = following
        if here == start or here in nodes:
            break
    return path


def kept_vertices(path: list[tuple[float, float]], tolerance: float) -> list[tuple[float, float]]:
    """The vertices that a border needs to stay within ``tolerance`` of its course: its ends, and
    between two kept ones the farthest from the segment that joins them, while any is too far."""
    points = np.array(path)
    kept, open_spans = {0, len(path) - 1}, [(0, len(path) - 1)]
    while open_spans:
        first, last = open_spans.pop()
        if last - first < 2:
            continue
        a, b = sorted((path[first], path[last]))
        a, along = np.array(a), np.array(b) - np.array(a)
        inner = points[first + 1 : last]
        length = along @ along
        share = np.clip((inner - a) @ along / length, 0, 1) if length else np.zeros(len(inner))
        away = np.hypot(*(inner - a - share[:, None] * along).T)
        if away.max() <= tolerance + TOLERANCE_MARGIN:
            continue
        ties = np.flatnonzero(away >= away.max() - DISTANCE_TIE) + first + 1
        middle = min(ties.tolist(), key=lambda i: path[i])
        kept.add(middle)
        open_spans += [(first, middle), (middle, last)]
    return [path[i] for i in sorted(kept)]


def border_vertices(edges: DataFrame, work: str, tolerance: float = TOLERANCE) -> DataFrame:
    """The vertices (x, y) that stay when every border in the network of ``edges`` (x1, y1, x2, y2)
    is simplified. A task holds one border at a time, which is no longer than a county's outline."""
    ends = [F.struct(F.col(f"x{i}").alias("x"), F.col(f"y{i}").alias("y")) for i in (1, 2)]
    network = materialize(
        edges.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
        .distinct()
        .withColumn("edge", F.monotonically_increasing_id()),
        f"{work}/network",
    )
    # A vertex with two neighbours has two edges, which belong to the same border.
    vertices = (
        network.select("edge", F.explode(F.array("a", "b")).alias("v"))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("degree"), F.min("edge").alias("a"), F.max("edge").alias("b"))
    )
    labels = components(vertices.where("degree = 2").select("a", "b"), f"{work}/borders")
    nodes = vertices.where("degree != 2").select("v")
    borders = (
        network.join(labels, F.col("edge") == F.col("node"), "left")
        .select(F.coalesce("component", "edge").alias("border"), "a", "b")
        .join(nodes.select(F.col("v").alias("a"), F.lit(True).alias("a_node")), "a", "left")
        .join(nodes.select(F.col("v").alias("b"), F.lit(True).alias("b_node")), "b", "left")
        .select(
            "border",
            F.col("a.x").alias("x1"), F.col("a.y").alias("y1"), F.col("b.x").alias("x2"), F.col("b.y").alias("y2"),
            F.col("a_node").isNotNull().alias("a_node"), F.col("b_node").isNotNull().alias("b_node"),
        )
    )

    def simplify(border: pd.DataFrame) -> pd.DataFrame:
        starts = border.loc[border["a_node"], ["x1", "y1"]].itertuples(index=False, name=None)
        stops = border.loc[border["b_node"], ["x2", "y2"]].itertuples(index=False, name=None)
        path = walk(border[["x1", "y1", "x2", "y2"]].to_numpy(), {*starts, *stops})
        return pd.DataFrame(kept_vertices(path, tolerance), columns=["x", "y"])

    return borders.groupBy("border").applyInPandas(simplify, "x double, y double").distinct()


def simplified_boundaries(boundaries: DataFrame, work: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Usable features (feature_no, geoid, geometry) with fewer vertices. Rings keep their order and
    start at their first vertex that stays. A ring with fewer than three different vertices left is
    dropped, an outer one with its whole part, so a tiny feature may end up without any part.
    Vertices with a missing coordinate are dropped."""
    features = materialize(valid_features(boundaries), f"{work}/features")
    kept = border_vertices(boundary_edges(boundaries), work, tolerance)
    ring = ["feature_no", "part_no", "ring_no"]
    vertices = (
        features.select("feature_no", F.posexplode("geometry").alias("part_no", "part"))
        .select("feature_no", "part_no", F.posexplode("part").alias("ring_no", "ring"))
        # a closed ring's last vertex is its first
        .withColumn("ring", F.when(F.get("ring", 0) == F.get("ring", F.size("ring") - 1), F.slice("ring", 1, F.size("ring") - 1)).otherwise(F.col("ring")))
        .select(*ring, F.posexplode("ring").alias("vertex_no", "v"))
        .select(*ring, "vertex_no", F.col("v.x").alias("x"), F.col("v.y").alias("y"))
    )
    point = F.struct("x", "y")
    rings = (
        vertices.join(kept, ["x", "y"], "left_semi")
        .groupBy(*ring)
        .agg(F.sort_array(F.collect_list(F.struct("vertex_no", "x", "y"))).alias("stay"), F.count_distinct(point).alias("n"))
        .where("n >= 3")
        .withColumn("stay", F.transform("stay", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"))))
        .select(*ring, F.array_append("stay", F.get("stay", 0)).alias("ring"))
    )
    parts = (
        rings.groupBy("feature_no", "part_no")
        .agg(F.min("ring_no").alias("outer"), F.sort_array(F.collect_list(F.struct("ring_no", "ring"))).alias("rings"))
        .where("outer = 0")
        .groupBy("feature_no")
        .agg(F.sort_array(F.collect_list(F.struct("part_no", F.col("rings.ring").alias("part")))).alias("parts"))
        .select("feature_no", F.col("parts.part").alias("simple"))
    )
    geometry = F.coalesce("simple", F.array().cast(GEOMETRY)).cast(GEOMETRY)
    return features.join(parts, "feature_no", "left").select("feature_no", "geoid", geometry.alias("geometry"))


def county_risk_map(shapes: DataFrame, day_report: DataFrame, day) -> DataFrame:
    """A row per feature of ``shapes`` with the county's highest risk in ``day_report``, the report
    rows of ``day``; NULL where it has none."""
    highest = day_report.groupBy("geoid").agg(F.max("risk_index").alias("risk_index"))
    return shapes.join(highest, "geoid", "left").select(
        "feature_no", "geoid", F.lit(day).cast("date").alias("date"), "risk_index", "geometry"
    )
