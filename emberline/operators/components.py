"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import materialize


def components(edges: DataFrame, work: str) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with the smallest node it reaches.

    Alternates two steps until nothing moves: each node hands its larger neighbours
    to its smallest one, then its smaller neighbours. Both are a minimum per node and
    a join, so a node with very many neighbours is never gathered. Paths shrink by
    half each time. Each pass is written under ``work``. Returns ``node`` and
    ``component`` for nodes that have an edge; the smallest node of a component is left
    out (it labels itself).
    """
    stars = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{work}/edges-0",
    )
    seen, turn = None, 0
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, turn = state, turn + 1
        stars = materialize(toward_smaller(toward_larger(stars)), f"{work}/edges-{turn}")


def toward_larger(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to the smallest of all."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def toward_smaller(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest).distinct()
