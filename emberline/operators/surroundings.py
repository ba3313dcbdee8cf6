"""What lies around a detection: heat that stays in one place for months, and counties
whose border a fire comes close to."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions import geometry as G
from emberline.operators import spatial as S
from emberline.operators.boundaries import boundary_edges
from emberline.session import materialize

#: Distances in degrees that differ by less count as equal.
MARGIN = 1e-9

STATIC_DISTANCE = 0.01
STATIC_DAYS = 10
STATIC_SPAN = 60
BORDER_REACH = 0.2

#: Small cells on each side of a cell of the borders in reach.
SMALL_CELLS = 4

#: Cells on each side of a tile, the share of the country that one search handles.
TILE_CELLS = 32
#: Distances that a search holds in memory at a time.
PAIRS_AT_ONCE = 4_000_000
LASTING = "longitude double, latitude double, active_days long, first_seen date, last_seen date"
LASTING_NAMES = [c.split()[0] for c in LASTING.split(", ")]


def with_position(qualified: DataFrame) -> DataFrame:
    return qualified.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def lasting_positions(reach: float, days: int, span: int) -> Callable[[pa.Table], pa.Table]:
    """The search of :func:`static_heat_detections` inside one tile.

    All positions of a cell are in reach of one another, so a cell's own dates count for each
    of them. Distances are taken only for dates that nothing in the cell itself shows, and only
    where no detection of such a date is in reach of the whole cell.
    """

    def search(tile: pa.Table) -> pa.Table:
        tx, ty = tile["_tx"][0].as_py() * TILE_CELLS, tile["_ty"][0].as_py() * TILE_CELLS
        # places in the tile, from 0; its neighbours' cells take two on each side
        cx, cy = tile["_cx"].to_numpy() - tx + 2, tile["_cy"].to_numpy() - ty + 2
        dates, day = np.unique(tile["date"].cast(pa.int32()).to_numpy(), return_inverse=True)
        found: list[tuple[np.ndarray, ...]] = []
        wide = TILE_CELLS + 4
        if len(dates) >= days and dates[-1] - dates[0] >= span:
            seen = np.zeros((wide, wide, len(dates)), bool)
            seen[cx, cy, day] = True
            rows = np.logical_or.reduce([seen[k : k + TILE_CELLS] for k in range(5)])
            around = np.logical_or.reduce([rows[:, k : k + TILE_CELLS] for k in range(5)])
            length = dates[len(dates) - 1 - around[:, :, ::-1].argmax(2)] - dates[around.argmax(2)]
            busy = (around.sum(2) >= days) & (length >= span) & seen[2:-2, 2:-2].any(2)
            order = np.lexsort((day, cy, cx))
            x, y = tile["longitude"].to_numpy()[order], tile["latitude"].to_numpy()[order]
            day, cell = day[order], (cx * wide + cy)[order]
            for i, j in np.argwhere(busy) + 2:
                begin, end = np.searchsorted(cell, [i * wide + j, i * wide + j + 1])
                spots = np.unique(np.column_stack((x[begin:end], y[begin:end])), axis=0)
                runs = [slice(*np.searchsorted(cell, [k * wide + j - 2, k * wide + j + 3])) for k in range(i - 2, i + 3)]
                found.append((spots, *dates_in_reach(spots, *(np.concatenate([v[r] for r in runs]) for v in (x, y, day)), seen[i, j], reach)))
        spots = np.concatenate([np.empty((0, 2)), *(f[0] for f in found)])
        active, first, last = (np.concatenate([np.empty(0, np.int64), *(f[k] for f in found)]) for k in (1, 2, 3))
        first, last = dates[first], dates[last]
        kept = (active >= days) & (last - first >= span)
        as_dates = [pa.array(v[kept].astype(np.int32)).cast(pa.date32()) for v in (first, last)]
        return pa.table([pa.array(spots[kept, 0]), pa.array(spots[kept, 1]), pa.array(active[kept]), *as_dates], names=LASTING_NAMES)

    return search


def dates_in_reach(
    spots: np.ndarray, x: np.ndarray, y: np.ndarray, day: np.ndarray, own: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of ``spots``, which share a cell: the number of days within ``reach``, the first and
    the last. ``x``, ``y`` and ``day`` are the detections around, ``own`` marks the cell's own days."""
    shown = own.copy()
    (left, low), (right, high) = spots.min(0), spots.max(0)
    shown[day[np.hypot(np.maximum(abs(x - left), abs(x - right)), np.maximum(abs(y - low), abs(y - high))) <= reach]] = True
    # of the other days, the detections that some spot of the cell may reach
    aside = np.hypot(np.maximum(0, np.maximum(left - x, x - right)), np.maximum(0, np.maximum(low - y, y - high)))
    open_ = np.flatnonzero(~shown[day] & (aside <= reach))
    open_ = open_[np.argsort(day[open_], kind="stable")]
    known = np.flatnonzero(shown)
    active = np.full(len(spots), len(known))
    first, last = np.full(len(spots), known[0]), np.full(len(spots), known[-1])
    if len(open_):
        x, y = x[open_], y[open_]
        others, starts = np.unique(day[open_], return_index=True)
        step = max(1, PAIRS_AT_ONCE // len(open_))
        for k in range(0, len(spots), step):
            part = slice(k, k + step)
            near = np.hypot(spots[part, :1] - x, spots[part, 1:] - y) <= reach
            met = np.logical_or.reduceat(near, starts, axis=1)
            active[part] += met.sum(1)
            first[part] = np.minimum(first[part], np.where(met, others, len(own)).min(1))
            last[part] = np.maximum(last[part], np.where(met, others, -1).max(1))
    return active, first, last


def dealt_into_tiles(rows: DataFrame, side: float) -> DataFrame:
    """Places and dates of ``rows`` with the cell of width ``side`` they lie in (``_cx``, ``_cy``), once
    for each tile (``_tx``, ``_ty``) that the cell belongs to or is at most two cells away from."""

    def tiles(cell: str):
        return F.explode(F.array_distinct(F.array(*[F.floor((F.col(cell) + k) / TILE_CELLS) for k in (-2, 2)])))

    return (
        rows.select("longitude", "latitude", "date", F.floor(F.col("longitude") / side).alias("_cx"), F.floor(F.col("latitude") / side).alias("_cy"))
        .withColumn("_tx", tiles("_cx"))
        .withColumn("_ty", tiles("_cy"))
    )


def static_heat_detections(
    qualified: DataFrame, work: str, distance: float = STATIC_DISTANCE, days: int = STATIC_DAYS, span: int = STATIC_SPAN
) -> DataFrame:
    """Qualified detections with others within ``distance`` on at least ``days`` different
    dates, the last at least ``span`` days after the first; with the number of those dates
    (``active_days``), ``first_seen`` and ``last_seen``.

    Positions are dealt into cells of which only the 5 x 5 around a detection can be in
    reach, and cells into square tiles. A tile also gets the cells just outside it, so each
    detection moves about once. Cells whose surroundings show too few dates are left out
    before any two positions are compared; this drops nearly all wildfires, which burn for days.
    """
    reach = distance + MARGIN
    # a hair smaller than exact, so that two positions of one cell are never out of reach
    side = reach / math.sqrt(2) * (1 - 1e-12)
    rows = materialize(with_position(qualified), f"{work}/positions")
    static = dealt_into_tiles(rows, side).groupBy("_tx", "_ty").applyInArrow(lasting_positions(reach, days, span), LASTING)
    return rows.join(static, ["longitude", "latitude"]).select(*qualified.columns, "active_days", "first_seen", "last_seen")


def county_distances(positions: DataFrame, boundaries: DataFrame, index: S.CountyIndex, work: str, reach: float = BORDER_REACH) -> DataFrame:
    """Every county within ``reach`` of each distinct position (``longitude, latitude``):
    ``near_geoid`` and ``distance``, 0 inside the county.

    The edges of each county are stored per cell that they are in reach of. Each cell is cut into
    small ones, and of those that hold positions each gets the edges that may be nearest to one of its
    points: at most its diagonal farther from its middle than the county's nearest. So the work per
    position does not depend on how many edges a border has.
    """
    limit = reach + MARGIN
    side = F.lit(limit / 2)
    small = limit / 2 / SMALL_CELLS
    diagonal = small * math.sqrt(2) + MARGIN

    def cells(low: str, high: str):
        return F.sequence(
            F.floor((F.least(low, high) - 2 * MARGIN - limit) / side), F.floor((F.greatest(low, high) + 2 * MARGIN + limit) / side)
        )

    borders = materialize(
        boundary_edges(boundaries)
        .select(F.col("geoid").alias("near_geoid"), F.struct("x1", "y1", "x2", "y2").alias("_e"), cells("x1", "x2").alias("_cx"), cells("y1", "y2").alias("_cy"))
        .withColumn("_cx", F.explode("_cx"))
        .withColumn("_cy", F.explode("_cy"))
        .distinct(),
        f"{work}/borders",
    )
    px, py, edge = F.col("longitude"), F.col("latitude"), F.col("_e")
    placed = positions.withColumn("_sx", F.floor(px / small)).withColumn("_sy", F.floor(py / small))
    middle = [(F.col(c) + 0.5) * small for c in ("_sx", "_sy")]
    around = (
        placed.select("_sx", "_sy")
        .distinct()
        .select("_sx", "_sy", *[F.floor(m / side).alias(c) for m, c in zip(middle, ("_cx", "_cy"))])
        .join(borders, ["_cx", "_cy"])
        .select("_sx", "_sy", "near_geoid", G.segment_distance(edge, *middle).alias("_d"), "_e")
        .where(F.col("_d") <= limit + diagonal)
        .groupBy("_sx", "_sy", "near_geoid")
        .agg(F.min("_d").alias("_least"), F.collect_list(F.struct("_d", "_e")).alias("_edges"))
        .select("_sx", "_sy", "near_geoid", "_least", F.inline("_edges"))
        .where(F.col("_d") <= F.col("_least") + diagonal)
        .select("_sx", "_sy", "near_geoid", "_e")
    )
    to_border = (
        placed.join(materialize(around, f"{work}/borders_around"), ["_sx", "_sy"])
        .select(*positions.columns, "near_geoid", G.segment_distance(edge, px, py).alias("distance"))
        .where(F.col("distance") <= limit)
    )
    inside = S.containing_counties(positions, index).select(*positions.columns, F.col("geoid").alias("near_geoid"), F.lit(0.0).alias("distance"))
    least = F.min("distance")
    return to_border.unionByName(inside).groupBy(*positions.columns, "near_geoid").agg(F.when(least < MARGIN, 0.0).otherwise(least).alias("distance"))


def fires_near_county(qualified: DataFrame, boundaries: DataFrame, index: S.CountyIndex, work: str, reach: float = BORDER_REACH) -> DataFrame:
    """Per county and date, the fires of other counties within ``reach`` of its border:
    their number, the nearest one's distance and their counties, and the fires inside.

    Fires of one place, county and date are counted before they meet the counties around.
    """
    rows = materialize(qualified, f"{work}/qualified")
    counted = with_position(rows).groupBy("longitude", "latitude", "geoid", "date").agg(F.count(F.lit(1)).alias("n"))
    near = county_distances(with_position(rows).select("longitude", "latitude").distinct(), boundaries, index, work, reach)
    inside = rows.groupBy("geoid", "date").agg(F.count(F.lit(1)).alias("fires_inside"))
    return (
        counted.join(near, ["longitude", "latitude"])
        .where(~F.col("geoid").eqNullSafe(F.col("near_geoid")))
        .groupBy(F.col("near_geoid").alias("geoid"), "date")
        .agg(
            F.sum("n").alias("fires_near"),
            F.min("distance").alias("nearest_distance"),
            F.sort_array(F.collect_set("geoid")).alias("from_counties"),
        )
        .join(inside, ["geoid", "date"], "left")
        .withColumn("fires_inside", F.coalesce("fires_inside", F.lit(0).cast("long")))
    )
