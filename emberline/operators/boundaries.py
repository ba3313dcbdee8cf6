"""County boundary features: validity, catalog, rejects, and their edges and parts.

A feature is ``(feature_no, properties, geometry)`` where geometry is
``array<array<array<struct<x, y>>>>``: parts, rings, vertices. The first ring
of a part is its outer ring and the rest are holes; for containment every ring
of every part counts under the even-odd rule, so ring roles need no tracking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import feature_id


def with_feature_status(boundaries: DataFrame) -> DataFrame:
    """Add ``geoid`` (resolved id) and ``reason`` (NULL when the feature is usable)."""
    geom = F.col("geometry")
    return boundaries.select(
        F.col("feature_no").cast("bigint").alias("feature_no"),
        feature_id("properties").alias("geoid"),
        geom,
    ).withColumn(
        "reason",
        F.when(geom.isNull() | (F.size(geom) <= F.lit(0)), F.lit("empty_geometry"))
        .when(F.col("geoid").isNull(), F.lit("no_id")),
    )


def valid_features(boundaries: DataFrame) -> DataFrame:
    """Usable features: ``feature_no, geoid, geometry``."""
    return (
        with_feature_status(boundaries)
        .where(F.col("reason").isNull())
        .select("feature_no", "geoid", "geometry")
    )


def boundary_catalog(boundaries: DataFrame) -> DataFrame:
    """One row per usable feature with its id, part, ring and vertex counts and bounding box."""
    feats = valid_features(boundaries)
    rings = F.flatten(F.col("geometry"))
    vertices = F.flatten(rings)
    xs = F.transform(vertices, lambda v: v["x"])
    ys = F.transform(vertices, lambda v: v["y"])
    return feats.select(
        "feature_no",
        "geoid",
        F.size("geometry").alias("n_parts"),
        F.size(rings).alias("n_rings"),
        F.size(vertices).cast("bigint").alias("n_vertices"),
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )


def boundary_rejects(boundaries: DataFrame) -> DataFrame:
    """One row per feature that county assignment ignores, with the reason."""
    return (
        with_feature_status(boundaries)
        .where(F.col("reason").isNotNull())
        .select("feature_no", "reason")
    )


def _ring_edges(ring):
    """Edges of one ring: each vertex to the next, and the last back to the first.

    A closed ring's closing pair is a zero-length edge and is dropped, as are
    edges with a missing coordinate.
    """
    n = F.size(ring)
    following = F.concat(F.slice(ring, 2, n), F.slice(ring, 1, 1))
    pairs = F.zip_with(
        ring,
        following,
        lambda a, b: F.struct(
            a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")
        ),
    )
    return F.filter(
        pairs,
        lambda e: e["x1"].isNotNull()
        & e["y1"].isNotNull()
        & e["x2"].isNotNull()
        & e["y2"].isNotNull()
        & ((e["x1"] != e["x2"]) | (e["y1"] != e["y2"])),
    )


def boundary_edges(boundaries: DataFrame) -> DataFrame:
    """One row per ring edge of every usable feature:
    ``feature_no, geoid, part_no, ring_no, edge_no, x1, y1, x2, y2`` (edges in ring order)."""
    parts = valid_features(boundaries).select(
        "feature_no", "geoid", F.posexplode("geometry").alias("part_no", "part")
    )
    rings = parts.select(
        "feature_no", "geoid", "part_no", F.posexplode("part").alias("ring_no", "ring")
    )
    edges = rings.select(
        "feature_no",
        "geoid",
        "part_no",
        "ring_no",
        F.posexplode(_ring_edges(F.col("ring"))).alias("edge_no", "e"),
    )
    return edges.select(
        "feature_no",
        "geoid",
        "part_no",
        "ring_no",
        "edge_no",
        F.col("e.x1").alias("x1"),
        F.col("e.y1").alias("y1"),
        F.col("e.x2").alias("x2"),
        F.col("e.y2").alias("y2"),
    )
