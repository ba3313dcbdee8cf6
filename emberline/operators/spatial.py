"""County assignment: which county contains each detection, else which is nearest.

The boundaries are a bounded dimension (a few thousand counties), while
detections grow without bound. So all indexing happens on the boundary side,
and each detection row is resolved where it lies, in a map-side pass, with no
shuffle of detection rows.

Index, on a square grid of cell size ``c``:

* ``whole`` per cell: the counties that cover all of it. No edge of theirs comes
  into the cell, so its points need no geometry at all.
* ``feats`` per cell: every feature with an edge in the cell, with its
  edges that lie in the cell's row band and reach the cell's column or further
  right. A ray from a point of the cell towards +x can only cross those edges,
  so even-odd counting over them decides containment exactly.
* ``near`` per cell that no county covers: every edge whose bounding box meets the
  3 x 3 block of cells around the cell. A point's nearest edge among them is its
  nearest edge overall when that distance is below ``c``: every other edge is at
  least ``c`` away.
* ``settled`` per cell: whether the above answers for every point of the cell.

Points inside no county with no edge closer than ``c`` (offshore, far outside)
go to an exact search over part bounding boxes on coarser grids, one level at a
time, until a level proves its answer; the top level covers every part. All points
of a cell are searched for at once.

The index is written once per run to the shared work folder and broadcast when
its estimated size is under a limit; otherwise it is joined by cell with a
shuffle, where adaptive execution splits hot cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import geometry as G
from emberline.operators.boundaries import boundary_edges
from emberline.session import materialize, path_exists

# Estimated in-memory bytes above which an index table is joined by shuffle
# instead of broadcast.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

# Cell indexes are computed on coordinates clamped to this range, so that any
# finite coordinate maps to a valid long.
_CELL_CLAMP = 1.0e15

# Layout version of the stored index; part of its folder name.
INDEX_FORMAT = 3

# The far search works on pieces: runs of up to this many consecutive edges of
# one ring, each with its own bounding box.
PIECE_EDGES = 32
PIECE_KEY = ["feature_no", "part_no", "ring_no", "piece"]

# Cells on each side of the areas that the far search handles as one.
FAR_CELLS = 1

# Relative margin on the acceptance radius, far above floating-point error.
_RADIUS_MARGIN = 1.0e-9


def _cell(v: Column, size: float) -> Column:
    scaled = F.greatest(F.lit(-_CELL_CLAMP), F.least(F.lit(_CELL_CLAMP), v / F.lit(size)))
    return F.floor(scaled).cast("long")


def _accept_radius(size: float) -> float:
    return size * (1.0 - _RADIUS_MARGIN) - 2 * G.DISTANCE_TIE


@dataclass
class CountyIndex:
    """Grid index of the usable county boundaries (see module docstring)."""

    cell: float
    cells: DataFrame
    parts: DataFrame
    part_edges: DataFrame
    extent: tuple[float, float, float, float] | None
    broadcast_cells: bool
    broadcast_part_edges: bool
    work_dir: str

    def cells_for_join(self) -> DataFrame:
        return F.broadcast(self.cells) if self.broadcast_cells else self.cells.hint("merge")

    def cells_where(self, holds: str) -> DataFrame:
        """The places of the cells for which a condition holds, to be joined."""
        chosen = self.cells.where(holds).select("_cx", "_cy")
        return F.broadcast(chosen) if self.broadcast_cells else chosen

    def part_edges_for_join(self) -> DataFrame:
        if self.broadcast_part_edges:
            return F.broadcast(self.part_edges)
        return self.part_edges


def build_county_index(
    boundaries: DataFrame,
    work_dir: str,
    cell_size: float | None = None,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> CountyIndex:
    """Build and write the grid index of ``boundaries`` under ``work_dir``.

    ``cell_size`` defaults to an eighth of the median feature extent, so most of a typical
    county lies in cells that it covers. The result does not depend on the cell size.
    """
    edges = boundary_edges(boundaries)
    boxes = edges.groupBy("feature_no", "geoid").agg(
        F.min(F.least("x1", "x2")).alias("minx"),
        F.min(F.least("y1", "y2")).alias("miny"),
        F.max(F.greatest("x1", "x2")).alias("maxx"),
        F.max(F.greatest("y1", "y2")).alias("maxy"),
        F.count(F.lit(1)).alias("n_edges"),
    )
    stats = boxes.agg(
        F.percentile_approx(F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny")), 0.5).alias("median"),
        F.min("minx").alias("gx0"),
        F.min("miny").alias("gy0"),
        F.max("maxx").alias("gx1"),
        F.max("maxy").alias("gy1"),
        F.count(F.lit(1)).alias("n"),
        F.sum("n_edges").alias("edge_count"),
    ).first()
    extent = None
    if stats is not None and stats["n"]:
        extent = (stats["gx0"], stats["gy0"], stats["gx1"], stats["gy1"])
    if cell_size is None:
        median = stats["median"] if stats is not None and stats["median"] else 0.0
        cell_size = median / 8.0 if median > 0 else 1.0
    c = float(cell_size)
    boxes = boxes.drop("n_edges")

    e = edges.select(
        "feature_no",
        "geoid",
        "part_no",
        F.struct("x1", "y1", "x2", "y2").alias("e"),
        _cell(F.least("x1", "x2"), c).alias("gx0"),
        _cell(F.greatest("x1", "x2"), c).alias("gx1"),
        _cell(F.least("y1", "y2"), c).alias("gy0"),
        _cell(F.greatest("y1", "y2"), c).alias("gy1"),
    )

    # Containment: feature cells x edge bands of the same feature and row.
    feature_cells = (
        boxes.withColumn("_cx", F.explode(F.sequence(_cell(F.col("minx"), c), _cell(F.col("maxx"), c))))
        .withColumn("_cy", F.explode(F.sequence(_cell(F.col("miny"), c), _cell(F.col("maxy"), c))))
    )
    edge_bands = e.select(
        "feature_no", "e", "gx0", "gx1", F.explode(F.sequence("gy0", "gy1")).alias("_cy")
    )
    contain = (
        feature_cells.join(edge_bands, ["feature_no", "_cy"])
        .where(F.col("gx1") >= F.col("_cx"))
        .groupBy("_cx", "_cy", "feature_no", "geoid", "minx", "miny", "maxx", "maxy")
        .agg(F.collect_list("e").alias("edges"), F.max(F.col("gx0") <= F.col("_cx")).alias("enters"))
        .withColumn("covers", ~F.col("enters") & G.contains(F.col("edges"), (F.col("_cx") + 0.5) * c, (F.col("_cy") + 0.5) * c))
        .where("enters OR covers")
        .groupBy("_cx", "_cy")
        .agg(
            F.collect_list(
                F.when(F.col("enters"), F.struct("geoid", "minx", "miny", "maxx", "maxy", "edges"))
            ).alias("feats"),
            F.collect_set(F.when(F.col("covers"), F.col("geoid"))).alias("whole"),
        )
    )

    # Proximity: every edge under each cell of the 3 x 3 block around its cells.
    near = (
        e.withColumn("_cx", F.explode(F.sequence(F.col("gx0") - 1, F.col("gx1") + 1)))
        .withColumn("_cy", F.explode(F.sequence(F.col("gy0") - 1, F.col("gy1") + 1)))
        .groupBy("_cx", "_cy")
        .agg(
            F.collect_list(
                F.struct(
                    F.col("e.x1").alias("x1"),
                    F.col("e.y1").alias("y1"),
                    F.col("e.x2").alias("x2"),
                    F.col("e.y2").alias("y2"),
                    F.col("geoid").alias("g"),
                )
            ).alias("near")
        )
    )
    covered = F.coalesce(F.size("whole") > 0, F.lit(False))
    # the distance to an edge is largest at a corner of the cell
    corners = [((F.col("_cx") + i) * c, (F.col("_cy") + j) * c) for i in (0, 1) for j in (0, 1)]
    beside = F.exists(
        "near", lambda e: F.greatest(*[G.segment_distance(e, x, y) for x, y in corners]) < _accept_radius(c) * (1.0 - _RADIUS_MARGIN)
    )
    cells = materialize(
        contain.join(near, ["_cx", "_cy"], "full")
        .withColumn("near", F.when(~covered, F.col("near")))
        .withColumn("settled", covered | F.coalesce(beside, F.lit(False))),
        f"{work_dir}/cells",
    )

    parts = materialize(
        edges.withColumn("piece", F.floor(F.col("edge_no") / PIECE_EDGES).cast("int"))
        .groupBy("feature_no", "geoid", *PIECE_KEY[1:])
        .agg(
            F.min(F.least("x1", "x2")).alias("minx"),
            F.min(F.least("y1", "y2")).alias("miny"),
            F.max(F.greatest("x1", "x2")).alias("maxx"),
            F.max(F.greatest("y1", "y2")).alias("maxy"),
            F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
        ),
        f"{work_dir}/parts",
    )

    size = cells.select(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.size("near"), F.lit(0))).alias("near_edges"),
        F.sum(
            F.coalesce(
                F.aggregate("feats", F.lit(0).cast("long"), lambda acc, f: acc + F.size(f["edges"]) + 2),
                F.lit(0).cast("long"),
            )
        ).alias("feat_edges"),
    ).first()
    cell_bytes = 64 * (size["rows"] or 0) + 48 * (size["near_edges"] or 0) + 40 * (size["feat_edges"] or 0)
    edge_count = (stats["edge_count"] or 0) if stats is not None else 0
    return CountyIndex(
        cell=c,
        cells=cells,
        parts=parts.drop("edges"),
        part_edges=parts.select(*PIECE_KEY, "geoid", "edges"),
        extent=extent,
        broadcast_cells=cell_bytes <= broadcast_limit,
        broadcast_part_edges=48 * edge_count <= broadcast_limit,
        work_dir=work_dir,
    )


def boundary_fingerprint(boundaries: DataFrame) -> str:
    """Content fingerprint of a boundary release: row count and an order-independent
    sum of row hashes."""
    hashed = boundaries.select(
        F.xxhash64(F.col("feature_no"), F.to_json("properties"), F.to_json("geometry")).alias("h")
    )
    row = hashed.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s")
    ).first()
    return f"{row['n']}-{row['s']}".replace("-", "m")


def county_index(
    boundaries: DataFrame,
    root: str,
    cell_size: float | None = None,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> CountyIndex:
    """The index of this boundary release, built once and stored under ``root``.

    Stored by content fingerprint, so every job over the same release reuses it
    and a new release gets its own. The metadata row is written last, so an
    interrupted build is never read.
    """
    spark = boundaries.sparkSession
    key = f"v{INDEX_FORMAT}-" + boundary_fingerprint(boundaries) + ("" if cell_size is None else f"c{cell_size!r}")
    path = f"{root.rstrip('/')}/county-index-{key}"
    meta = spark.read.parquet(f"{path}/meta").first() if path_exists(spark, f"{path}/meta/_SUCCESS") else None
    if meta is None:
        index = build_county_index(boundaries, path, cell_size, broadcast_limit)
        extent = index.extent or (None, None, None, None)
        spark.createDataFrame(
            [(index.cell, *extent, index.broadcast_cells, index.broadcast_part_edges)],
            "cell double, gx0 double, gy0 double, gx1 double, gy1 double, bc boolean, bp boolean",
        ).write.mode("overwrite").parquet(f"{path}/meta")
        return index
    parts = spark.read.parquet(f"{path}/parts")
    extent = None if meta["gx0"] is None else (meta["gx0"], meta["gy0"], meta["gx1"], meta["gy1"])
    return CountyIndex(
        cell=meta["cell"],
        cells=spark.read.parquet(f"{path}/cells"),
        parts=parts.drop("edges"),
        part_edges=parts.select(*PIECE_KEY, "geoid", "edges"),
        extent=extent,
        broadcast_cells=meta["bc"],
        broadcast_part_edges=meta["bp"],
        work_dir=path,
    )


def spread(rows: DataFrame) -> DataFrame:
    """Spread rows over the cluster's parallelism when the input has fewer partitions.

    The county lookup is CPU-heavy per row; a scan of a few large files can
    yield fewer partitions than there are cores. Inputs already split finer
    are left as they are, with no shuffle. For scans only: counting the partitions
    of rows that come out of a shuffle would run that shuffle.
    """
    target = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < target:
        return rows.repartition(target)
    return rows


def locate(rows: DataFrame, index: CountyIndex, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Add county lookups to every row, map-side.

    Adds ``_inside`` (smallest id of a feature strictly containing the point),
    ``_near_g`` and ``_near_d`` (nearest edge's county and distance, proven
    exact when ``_near_ok``), and ``_needs_far`` (the point needs the far
    search). NULL coordinates give NULL lookups and no far search.
    """
    c = index.cell
    radius = _accept_radius(c)
    cols = rows.columns
    px, py = F.col(lon), F.col(lat)
    keyed = rows.withColumn("_cx", _cell(px, c)).withColumn("_cy", _cell(py, c))
    joined = keyed.join(index.cells_for_join(), ["_cx", "_cy"], "left")

    within = F.array_min(
        F.transform(
            F.filter(
                F.col("feats"),
                lambda f: (f["minx"] < px)
                & (px < f["maxx"])
                & (f["miny"] < py)
                & (py < f["maxy"])
                & G.contains(f["edges"], px, py),
            ),
            lambda f: f["geoid"],
        )
    )
    inside = F.least(F.array_min("whole"), within)
    step1 = joined.select(*cols, inside.alias("_inside"), "near")
    has_pos = px.isNotNull() & py.isNotNull()
    cand = F.when(
        F.col("_inside").isNull() & has_pos,
        F.transform(
            F.coalesce(F.col("near"), F.array()),
            lambda e: F.struct(G.segment_distance(e, px, py).alias("d"), e["g"].alias("g")),
        ),
    )
    step2 = step1.select(*cols, "_inside", cand.alias("_cand"))
    step3 = step2.select(
        *cols,
        "_inside",
        "_cand",
        F.array_min(F.transform(F.col("_cand"), lambda s: s["d"])).alias("_near_d"),
    )
    near_g = F.array_min(
        F.transform(
            F.filter(F.col("_cand"), lambda s: s["d"] <= F.col("_near_d") + F.lit(G.DISTANCE_TIE)),
            lambda s: s["g"],
        )
    )
    near_ok = F.coalesce(F.col("_near_d") < F.lit(radius), F.lit(False))
    return step3.select(
        *cols,
        "_inside",
        near_g.alias("_near_g"),
        "_near_d",
        near_ok.alias("_near_ok"),
        (has_pos & F.col("_inside").isNull() & ~near_ok).alias("_needs_far"),
    )


def far_nearest(points: DataFrame, index: CountyIndex, work_dir: str) -> DataFrame:
    """Exact nearest county for distinct points ``(px, py)`` far from every edge.
    Returns ``px, py, geoid, distance``.

    The search runs once for all points of a cell, so it grows with the area that points
    lie in, not with their number. Its ``reach`` is the diagonal of the box around them: an
    edge that is nearest to any of them is at most so much farther from the middle of the
    box than the edge nearest to the middle. Only such edges are measured for each point.
    """
    spark = points.sparkSession
    if index.extent is None:
        return spark.createDataFrame([], "px double, py double, geoid string, distance double")
    side = index.cell * FAR_CELLS
    placed = points.select("px", "py", _cell(F.col("px"), side).alias("_fx"), _cell(F.col("py"), side).alias("_fy"))
    west, east, south, north = F.min("px"), F.max("px"), F.min("py"), F.max("py")
    groups = placed.groupBy("_fx", "_fy").agg(
        (west / 2 + east / 2).alias("px"), (south / 2 + north / 2).alias("py"), F.hypot(east - west, north - south).alias("reach")
    )
    edges = far_edges(materialize(groups, f"{work_dir}/far_groups"), index, work_dir)
    measured = placed.join(edges, ["_fx", "_fy"]).select(
        "px",
        "py",
        F.transform("near", lambda e: F.struct(G.segment_distance(e, F.col("px"), F.col("py")).alias("d"), e["g"].alias("g"))).alias("c"),
    )
    best = measured.select("px", "py", F.array_min(F.transform("c", lambda x: x["d"])).alias("distance"), "c")
    return best.select(
        "px",
        "py",
        F.array_min(
            F.transform(
                F.filter("c", lambda x: x["d"] <= F.col("distance") + F.lit(G.DISTANCE_TIE)),
                lambda x: x["g"],
            )
        ).alias("geoid"),
        "distance",
    )


def far_edges(groups: DataFrame, index: CountyIndex, work_dir: str) -> DataFrame:
    """The edges (``near``) that are at most ``reach`` farther from ``(px, py)`` than the
    nearest one, for each group ``_fx, _fy``.

    Level k uses cells of size ``c * 4**k`` keyed by the bounding boxes of
    pieces (runs of up to PIECE_EDGES consecutive ring edges). For a point, the
    pieces in its 3 x 3 block bound the nearest distance from above by their farthest
    bounding-box corner ``U`` (every vertex of a piece lies in its box); when
    ``U`` and the reach together are under the cell size, no piece outside the block
    counts, and only pieces whose box lies within them need their edges measured. Unproven
    points move up a level; the top level's block covers every piece.
    """
    gx0, gy0, gx1, gy1 = index.extent
    span = max(gx1 - gx0, gy1 - gy0, index.cell)
    top = max(1, math.ceil(math.log(span / index.cell, 4)) + 1)
    group = ["_fx", "_fy", "px", "py", "reach"]

    def widened(distance: str) -> Column:
        return (F.col(distance) + F.col("reach")) * (1.0 + _RADIUS_MARGIN) + G.DISTANCE_TIE

    remaining = groups.select(group)
    results = []
    for level in range(1, top + 1):
        s = index.cell * (4 ** level)
        is_top = level == top
        pc = index.parts.withColumn(
            "kx", F.explode(F.sequence(_cell(F.col("minx"), s), _cell(F.col("maxx"), s)))
        ).withColumn("ky", F.explode(F.sequence(_cell(F.col("miny"), s), _cell(F.col("maxy"), s))))
        bx, by = _cell(F.col("px"), s), _cell(F.col("py"), s)
        if is_top:
            bx = F.greatest(F.lit(math.floor(gx0 / s)), F.least(F.lit(math.floor(gx1 / s)), bx))
            by = F.greatest(F.lit(math.floor(gy0 / s)), F.least(F.lit(math.floor(gy1 / s)), by))
        offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
        pts9 = (
            remaining.withColumn("ox", F.explode(offsets))
            .withColumn("oy", F.explode(offsets))
            .select(*group, (bx + F.col("ox")).alias("kx"), (by + F.col("oy")).alias("ky"))
        )
        pairs = pts9.join(F.broadcast(pc), ["kx", "ky"]).select(
            *group,
            *PIECE_KEY,
            G.box_min_distance(F.col("px"), F.col("py"), F.col("minx"), F.col("miny"), F.col("maxx"), F.col("maxy")).alias("mind"),
            G.box_max_distance(F.col("px"), F.col("py"), F.col("minx"), F.col("miny"), F.col("maxx"), F.col("maxy")).alias("maxd"),
        )
        per_group = pairs.groupBy("_fx", "_fy").agg(
            F.min("maxd").alias("u"),
            F.collect_set(F.struct("mind", *PIECE_KEY)).alias("cands"),
        )
        proven = F.lit(True) if is_top else widened("u") < F.lit(_accept_radius(s))
        bound = materialize(
            remaining.join(per_group, ["_fx", "_fy"], "left").withColumn(
                "proven", F.coalesce(proven & F.col("u").isNotNull(), F.lit(False))
            ),
            f"{work_dir}/far_level_{level}",
        )
        chosen = bound.where("proven").select(*group, widened("u").alias("_limit"), F.explode("cands").alias("p"))
        results.append(chosen.where("p.mind <= _limit").select(*group, *[F.col(f"p.{k}").alias(k) for k in PIECE_KEY]))
        remaining = bound.where(~F.col("proven")).select(group)
        if is_top or remaining.isEmpty():
            break
    chosen_all = results[0]
    for r in results[1:]:
        chosen_all = chosen_all.unionByName(r)
    edge = F.col("e")
    measured = chosen_all.join(index.part_edges_for_join(), PIECE_KEY).select(*group, "geoid", F.explode("edges").alias("e")).select(
        *group, G.segment_distance(edge, F.col("px"), F.col("py")).alias("d"), F.struct("e.*", F.col("geoid").alias("g")).alias("e")
    )
    least = measured.groupBy("_fx", "_fy", "reach").agg(F.min("d").alias("least"), F.collect_list(F.struct("d", "e")).alias("c"))
    return least.withColumn("_limit", widened("least")).select(
        "_fx", "_fy", F.transform(F.filter("c", lambda x: x["d"] <= F.col("_limit")), lambda x: x["e"]).alias("near")
    )


def positions_outside(rows: DataFrame, index: CountyIndex, cells: DataFrame, lon: str, lat: str) -> DataFrame:
    """Distinct positions (``px, py``) of the rows that lie in none of the cells."""
    return (
        rows.select(F.col(lon).alias("px"), F.col(lat).alias("py"))
        .where(F.col("px").isNotNull() & F.col("py").isNotNull())
        .withColumn("_cx", _cell(F.col("px"), index.cell))
        .withColumn("_cy", _cell(F.col("py"), index.cell))
        .join(cells, ["_cx", "_cy"], "left_anti")
        .select("px", "py")
        .distinct()
    )


def locate_all(rows: DataFrame, index: CountyIndex, work_dir: str, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows with the full assignment: ``_geoid``, ``_kind`` (``inside``,
    ``fallback`` or ``none``) and ``_distance`` (fallback distance).

    Rows resolve map-side. The positions that need the far search are found
    among the distinct positions of cells that are not settled, mostly off the
    coast, searched, and their answers broadcast back when they are few,
    or else joined to just the rows that need them.
    """
    positions = positions_outside(rows, index, index.cells_where("settled"), lon, lat)
    far_points = materialize(
        locate(positions, index, "px", "py").where(F.col("_needs_far")).select("px", "py"), f"{work_dir}/far_points"
    )
    located = locate(rows, index, lon, lat)
    far = materialize(far_nearest(far_points, index, work_dir), f"{work_dir}/far")
    n_far = far.count()
    far_cols = far.select(
        F.col("px").alias("_fx"),
        F.col("py").alias("_fy"),
        F.col("geoid").alias("_far_g"),
        F.col("distance").alias("_far_d"),
    )
    cond = (F.col(lon) == F.col("_fx")) & (F.col(lat) == F.col("_fy"))
    if 48 * n_far <= DEFAULT_BROADCAST_LIMIT:
        joined = located.join(F.broadcast(far_cols), cond, "left")
    else:
        resolved = located.where(~F.col("_needs_far")).select(
            "*",
            F.lit(None).cast("double").alias("_fx"),
            F.lit(None).cast("double").alias("_fy"),
            F.lit(None).cast("string").alias("_far_g"),
            F.lit(None).cast("double").alias("_far_d"),
        )
        joined = resolved.unionByName(
            located.where(F.col("_needs_far")).join(far_cols, cond, "left")
        )
    has_pos = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    kind = (
        F.when(~has_pos, F.lit("none"))
        .when(F.col("_inside").isNotNull(), F.lit("inside"))
        .otherwise(F.lit("fallback"))
    )
    geoid = F.coalesce(
        F.col("_inside"), F.when(F.col("_near_ok"), F.col("_near_g")), F.col("_far_g")
    )
    distance = F.when(
        has_pos & F.col("_inside").isNull(),
        F.when(F.col("_near_ok"), F.col("_near_d")).otherwise(F.col("_far_d")),
    )
    return joined.select(*rows.columns, geoid.alias("_geoid"), kind.alias("_kind"), distance.alias("_distance"))


def distinct_positions(detections: DataFrame) -> DataFrame:
    """Distinct finite (longitude, latitude) pairs of cleaned detections."""
    return (
        detections.select("longitude", "latitude")
        .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .distinct()
    )


def point_in_polygon(detections: DataFrame, index: CountyIndex) -> DataFrame:
    """Distinct positions strictly inside some county: ``longitude, latitude, geoid``."""
    located = locate(distinct_positions(detections), index)
    return located.where(F.col("_inside").isNotNull()).select(
        "longitude", "latitude", F.col("_inside").alias("geoid")
    )


def containing_counties(positions: DataFrame, index: CountyIndex, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """A row for every county that strictly contains a position, with its ``geoid``: several
    where counties overlap."""
    px, py = F.col(lon), F.col(lat)
    keyed = positions.withColumn("_cx", _cell(px, index.cell)).withColumn("_cy", _cell(py, index.cell))
    holding = F.filter(
        "feats",
        lambda f: (f["minx"] < px) & (px < f["maxx"]) & (f["miny"] < py) & (py < f["maxy"]) & G.contains(f["edges"], px, py),
    )
    found = F.array_union("whole", F.transform(holding, lambda f: f["geoid"]))
    return keyed.join(index.cells_for_join(), ["_cx", "_cy"]).select(*positions.columns, F.explode(found).alias("geoid"))


def nearest_county(detections: DataFrame, index: CountyIndex, work_dir: str) -> DataFrame:
    """Distinct positions inside no county, with the nearest county at any distance:
    ``longitude, latitude, geoid, distance``.

    Detections in cells that a county covers, which are most, are left out before positions
    are made distinct. The others are looked up once.
    """
    positions = positions_outside(detections, index, index.cells_where("size(whole) > 0"), "longitude", "latitude")
    outside = materialize(locate(positions, index, "px", "py").where("_inside IS NULL"), f"{work_dir}/outside")
    far = far_nearest(outside.where("_needs_far").select("px", "py"), index, work_dir)
    # without any county there is nothing to search: positions keep NULLs
    near = outside if index.extent is None else outside.where("_near_ok")
    return near.select("px", "py", "_near_g", "_near_d").union(far).toDF("longitude", "latitude", "geoid", "distance")


def assign_county(detections: DataFrame, index: CountyIndex, work_dir: str) -> DataFrame:
    """Every detection row, repeats kept, plus ``county_geoid``."""
    located = locate_all(spread(detections), index, work_dir)
    return located.select(*detections.columns, F.col("_geoid").alias("county_geoid"))


def assignment_audit(detections: DataFrame, index: CountyIndex, work_dir: str) -> DataFrame:
    """Per run day: rows, rows without a position, rows inside a county, fallback rows
    and the farthest fallback distance."""
    located = locate_all(spread(detections), index, work_dir)
    kind = F.col("_kind")
    return located.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(kind == "none", 1)).alias("no_position"),
        F.count(F.when(kind == "inside", 1)).alias("inside"),
        F.count(F.when(kind == "fallback", 1)).alias("fallback"),
        F.max(F.when(kind == "fallback", F.col("_distance"))).alias("max_fallback_distance"),
    )
