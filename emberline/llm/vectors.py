"""Embedding operators: near-duplicate links by crowds and random-projection trees,
and exact top-k search by segment statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.components import components
from emberline.llm.rows import content_key, dealt_into_cells, stored, with_class_ids

THRESHOLD = 0.95
TREES = 12
#: Vectors that the split points are learned from; every vector is then placed.
SAMPLE = 20_000
LEAF_ROWS = 500
#: Share of a node's vectors, around its split point, that go to both sides.
OVERLAP = 0.08

TOP = 5
SCALE = 256
#: Segments per vector, coarse to fine, whose means and deviations bound a score.
RESOLUTIONS = (4, 16)
CANDIDATE_BLOCK = 8_192
QUERY_BLOCK = 4_096


def usable(vector: str) -> Column:
    """True for a vector that has components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow list column of equally long rows as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def links_into(vectors: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """How many of the ``others`` each vector links with."""
    counts = [(vectors[start : start + 256] @ others.T >= threshold).sum(axis=1) for start in range(0, len(vectors), 256)]
    return np.concatenate([np.zeros(0, dtype=np.int64), *counts])


def crowds(sample: np.ndarray, least: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres that link with more than ``least`` sampled vectors, and the sample without those.

    The vector with the most links is taken first, and what links with it is set aside;
    in the end no vector left links with more than ``least`` others.
    """
    left, counts, centres = sample, links_into(sample, sample, threshold), []
    while len(left) and counts.max() > least:
        centres.append(left[counts.argmax()])
        near = left @ centres[-1] >= threshold
        near[counts.argmax()] = True
        gone, left = left[near], left[~near]
        counts = counts[~near] - links_into(left, gone, threshold)
    return np.array(centres).reshape(-1, sample.shape[1]), left


def fit_forest(sample: np.ndarray, least: int, seed: int = 11) -> list[list[tuple]]:
    """Random splits, tree by tree: (direction, low, high, left child, right child).

    Each split projects a node's vectors on a random direction and halves them; those
    between the low and high mark belong to both halves. Nodes stop at ``least`` sampled
    vectors. A child below 0 is a leaf.
    """
    rng = np.random.default_rng(seed)
    forest = []
    for _ in range(TREES):
        tree: list = []
        leaves = 0

        def grow(inside: np.ndarray) -> int:
            nonlocal leaves
            direction = rng.standard_normal(sample.shape[1])
            at = sample[inside] @ direction if len(inside) > least else np.zeros(1)
            low, mid, high = np.quantile(at, [0.5 - OVERLAP / 2, 0.5, 0.5 + OVERLAP / 2])
            if not (at <= mid).sum() < len(at) or len(inside) <= least:
                leaves += 1
                return -leaves
            tree.append(None)
            me = len(tree) - 1
            tree[me] = (direction, low, high, grow(inside[at <= mid]), grow(inside[at > mid]))
            return me

        grow(np.arange(len(sample)))
        forest.append(tree)
    return forest


def leaves_of(
    vectors: np.ndarray, centres: np.ndarray, forest: list[list[tuple]], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Every (vector, leaf) pair; leaves are numbered through all trees, crowds below 0.

    A crowd takes what lies within twice the angle of a link from its centre, so it holds
    every link of the vectors that link with the centre. Those need no tree.
    """
    who, where = [], []
    alone = np.ones(len(vectors), dtype=bool)
    for start in range(0, len(centres), 256):
        near = vectors @ centres[start : start + 256].T
        alone &= ~(near >= threshold).any(axis=1)
        inside, centre = np.nonzero(near >= 2 * threshold**2 - 1 - 1e-9)
        who.append(inside)
        where.append(-1 - start - centre)
    for number, tree in enumerate(forest):
        todo = [(0 if tree else -1, np.flatnonzero(alone))]
        while todo:
            node, inside = todo.pop()
            if node < 0:
                who.append(inside)
                where.append(np.full(len(inside), (number << 32) - node, dtype=np.int64))
                continue
            direction, low, high, left, right = tree[node]
            at = vectors[inside] @ direction
            todo += [(left, inside[at <= high]), (right, inside[at > low])]
    return np.concatenate(who), np.concatenate(where)


def joined_labels(linked: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each row of a square matrix of links."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels[None, :], len(labels)).min(axis=1))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors whose cosine reaches ``threshold`` and name their components.

    ``vectors`` has ``vec_id`` and ``embedding`` (equally long); other columns are
    ignored. Equal vectors are compared once, with their number. Groups too large for a
    leaf, which the splits of a tree would part, are found around their centres and kept
    whole. The other vectors are placed in the leaves of many random-projection trees.
    Vectors are compared within each group and leaf, in double precision and in cells
    where it is large; a pair counts in the first it shares.

    Returns one row per input row: vec_id, n_links, component_id (smallest vec_id
    reachable) and kept. A vector that is NULL, empty, zero or not finite links with
    nothing and is its own component; repeated rows are vectors of their own.
    """
    spark = vectors.sparkSession
    nonzero = usable("embedding") & F.exists("embedding", lambda x: x != 0)
    table = stored(
        vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding", nonzero.alias("valid"))
        .withColumn("key", content_key("embedding")),
        "vectors",
    )
    points = stored(
        table.where("valid").groupBy("key").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")),
        "points",
    )
    sample = points.orderBy(F.xxhash64("row")).limit(SAMPLE).select("embedding").toArrow().column(0)
    if not len(sample):
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    least = max(2, LEAF_ROWS * len(sample) // points.count())
    centres, others = crowds(unit(matrix(sample)), least, threshold)
    forest = fit_forest(others, least)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            who, leaf = leaves_of(unit(matrix(batch.column("embedding"))), centres, forest, threshold)
            order = np.lexsort((leaf, who))
            who, leaf = who[order], leaf[order]
            ends = np.searchsorted(who, np.arange(len(batch) + 1))
            all_leaves = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf))
            take = pa.array(who)
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), *(batch.column(c).take(take) for c in ("row", "copies", "embedding")), all_leaves.take(take)],
                names=["leaf", "row", "copies", "embedding", "leaves"],
            )

    def compare(cell: pa.Table) -> pa.Table:
        rows, copies = (cell.column(c).to_numpy() for c in ("row", "copies"))
        order = np.argsort(rows)
        rows, copies, x = rows[order], copies[order], unit(matrix(cell.column("embedding")))[order]
        linked = x @ x.T >= threshold
        np.fill_diagonal(linked, False)
        chunk = cell.column("_chunk").to_numpy()[order]
        if cell.column("_low")[0] != cell.column("_high")[0]:
            linked &= chunk[:, None] != chunk[None, :]
        roots = rows[joined_labels(linked)]
        leaf = cell.column("leaf")[0].as_py()
        lists = cell.column("leaves").combine_chunks().take(pa.array(order))
        owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
        flat = lists.flatten().to_numpy()
        names, places = np.unique(flat[flat < leaf], return_inverse=True)
        for start in range(0, len(names), 1024):
            here = (places >= start) & (places < start + 1024)
            earlier = np.zeros((len(rows), min(1024, len(names) - start)), dtype=np.float32)
            earlier[owner[flat < leaf][here], places[here] - start] = 1
            linked &= earlier @ earlier.T == 0
        return pa.table({"row": rows, "links": linked @ copies, "root": roots})

    shape = "leaf long, row long, copies long, embedding {}, leaves array<long>"
    placed = points.mapInArrow(place, shape.format(table.schema["embedding"].dataType.simpleString()))
    found = stored(
        dealt_into_cells(stored(placed, "leaves"), "leaf", "row", 4 * LEAF_ROWS)
        .groupBy("leaf", "_low", "_high")
        .applyInArrow(compare, "row long, links long, root long")
        .groupBy("row", "root")
        .agg(F.sum("links").alias("links")),
        "links",
    )
    joined = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    named = (
        points.select("key", "row", "copies")
        .join(links, "row", "left")
        .join(joined.withColumnRenamed("node", "row"), "row", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "row").alias("component"))
    )
    rows = table.drop("embedding").join(named, F.when(F.col("valid"), table["key"]) == named["key"], "left")
    return with_class_ids(rows.drop("key", "valid"), "vec_id", "component_id").withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, by their largest component first, which avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment, mean and deviation times the root of its length: the dot product of
    two such rows is at least the dot product of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.concatenate([np.stack([p.mean(axis=1), p.std(axis=1)], axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) index pairs that hold each query's ``top`` scores of this block.

    A distance is bounded from below, and so a score from above, by segment means and
    deviations. The candidates with the best coarse bounds are scored first; what no
    finer bound lifts to the worst of those is dropped, and the rest is scored exactly.
    """
    own = query_ids[:, None] == ids[None, :]
    bounds = segment_statistics(queries, RESOLUTIONS[0]) @ segment_statistics(vectors, RESOLUTIONS[0]).T
    bounds[own] = -np.inf
    first = np.argpartition(-bounds, min(4 * top, len(ids) - 1), axis=1)[:, : 4 * top]
    scores = np.einsum("qd,qcd->qc", queries, vectors[first])
    scores[np.take_along_axis(own, first, axis=1)] = -np.inf
    worst = np.sort(scores, axis=1)[:, -top] if scores.shape[1] >= top else np.full(len(queries), -np.inf)
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max() + 1e-6
    alive = (bounds >= (worst - slack)[:, None]) & ~own
    for segments in RESOLUTIONS[1:]:
        fine, finer = segment_statistics(queries, segments), segment_statistics(vectors, segments)
        for q in range(len(queries)):
            left = np.flatnonzero(alive[q])
            alive[q, left] = finer[left] @ fine[q] >= worst[q] - slack[q]
    q_at, c_at = [], []
    for q in range(len(queries)):
        left = np.flatnonzero(alive[q])
        best = np.lexsort((ids[left], -(vectors[left] @ queries[q])))[:top]
        q_at.append(np.full(len(best), q))
        c_at.append(left[best])
    return np.concatenate(q_at), np.concatenate(c_at)


def top_matches(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """Each query's ``top`` candidates by inner product of whole-number vectors.

    Both tables have ``vec_id`` and ``vector`` (doubles holding whole numbers, equally
    long, with exact products: below 2^53 in all). They are dealt into blocks, and each
    block of queries meets each block of candidates once; of a meeting only the best
    are kept. A candidate with the query's own id is left out; equal scores go to the
    smaller id, and repeated rows are candidates of their own. Rows without an id take
    no part; an empty table on either side gives no rows. Returns query_id, rank from 1,
    vec_id and score.
    """
    queries, candidates = (t.where(F.col("vec_id").isNotNull()) for t in (queries, candidates))
    counts = [queries.count(), candidates.count()]
    rows, columns = (-(-n // block) or 1 for n, block in zip(counts, (QUERY_BLOCK, CANDIDATE_BLOCK)))

    def in_blocks(table: DataFrame, blocks: int, others: int, own: str, other: str) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))
        )

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
        if not len(left) or not len(right):
            return pa.table({k: pa.array([], v) for k, v in kinds.items()})
        query_ids, ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        wanted, offered = matrix(left.column("vector")), matrix(right.column("vector"))
        found = []
        for start in range(0, len(wanted), 256):
            some = wanted[start : start + 256]
            q, c = best_in_block(some, query_ids[start : start + 256], offered, ids, top)
            found.append((query_ids[start + q], ids[c], np.einsum("nd,nd->n", some[q], offered[c]).astype(np.int64)))
        return pa.table(dict(zip(kinds, map(np.concatenate, zip(*found)))))

    blocks = ["query_block", "candidate_block"]
    met = (
        in_blocks(queries, rows, columns, *blocks)
        .groupBy(*blocks)
        .cogroup(in_blocks(candidates, columns, rows, *blocks[::-1]).groupBy(*blocks))
        .applyInArrow(meet, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Usable rows with their components as floor(scale * x); others take no part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(usable("embedding")).select("vec_id", whole.alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches, among all vectors, of every vector whose id 50 divides."""
    vectors = stored(whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")), "whole")
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all vectors of the folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
