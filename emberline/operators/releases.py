"""Comparison of two boundary releases by the detections they move from county to county."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators import spatial as S
from emberline.session import materialize


def boundary_release_diff(detections: DataFrame, before: S.CountyIndex, after: S.CountyIndex, work: str) -> DataFrame:
    """Per county that loses or gains rows between two releases: its rows before and after, the
    rows ``lost`` and ``gained``, and the other counties they go to or come from.

    Detections (NaN and infinities already NULL) are read once and reduced to their distinct
    positions with row counts; both releases are looked up for those. Rows without a position
    count nowhere. Ids are compared as text, so a renumbered county moves all its rows.
    """
    positions = materialize(
        detections.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy("longitude", "latitude")
        .agg(F.count(F.lit(1)).alias("rows")),
        f"{work}/positions",
    )
    old = S.assign_county(positions, before, f"{work}/before").withColumnRenamed("county_geoid", "old")
    both = S.assign_county(materialize(old, f"{work}/old"), after, f"{work}/after").withColumnRenamed("county_geoid", "new")
    moves = both.groupBy("old", "new").agg(F.sum("rows").alias("rows"))
    moved = ~F.col("old").eqNullSafe(F.col("new"))
    none, no_county = F.lit(0).cast("long"), F.lit(None).cast("string")
    leaving = F.struct(
        F.col("old").alias("geoid"),
        F.col("rows").alias("rows_before"),
        none.alias("rows_after"),
        F.when(moved, F.col("rows")).otherwise(none).alias("lost"),
        none.alias("gained"),
        F.when(moved, F.col("new")).alias("lost_to"),
        no_county.alias("gained_from"),
    )
    arriving = F.struct(
        F.col("new").alias("geoid"),
        none.alias("rows_before"),
        F.col("rows").alias("rows_after"),
        none.alias("lost"),
        F.when(moved, F.col("rows")).otherwise(none).alias("gained"),
        no_county.alias("lost_to"),
        F.when(moved, F.col("old")).alias("gained_from"),
    )
    return (
        moves.select(F.inline(F.array(leaving, arriving)))
        .where("geoid is not null")
        .groupBy("geoid")
        .agg(
            *[F.sum(c).alias(c) for c in ("rows_before", "rows_after", "lost", "gained")],
            *[F.sort_array(F.collect_set(c)).alias(c) for c in ("lost_to", "gained_from")],
        )
        .where("lost > 0 or gained > 0")
    )
