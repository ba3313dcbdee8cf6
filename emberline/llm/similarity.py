"""Join of texts whose word shingles overlap: MinHash candidates, pruned by the
probability that they are similar enough, then compared exactly."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.components import components
from emberline.llm.rows import content_key, dealt_into_cells, stored, with_class_ids
from emberline.llm.text import group_numbers, shingles, whole_groups, word_slabs
from emberline.llm.vectors import joined_labels

SIMILARITY = 0.8
#: 25 bands of 5 values: of pairs at a similarity of 0.8, one in 20,000 shares no band.
BANDS, BAND_VALUES = 25, 5
#: A pair is dropped once its chance of reaching the similarity is below this.
TOLERANCE = 1e-4
CELL_ROWS = 256

_FACTORS = np.random.default_rng(3).integers(1 << 62, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64) | np.uint64(1)


def least_matches(similarity: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each further band's worth of values, how many must be equal to go on.

    With m of n MinHash values equal and any similarity equally likely beforehand, the
    similarity reaches s with probability P(Binomial(n + 1, s) <= m).
    """
    least = []
    for n in range(BAND_VALUES, BANDS * BAND_VALUES + 1, BAND_VALUES):
        reached, m = 0.0, -1
        while reached < tolerance:
            m += 1
            reached += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, text, by its MinHash values; NULL if it has no words."""
    for batch in batches:
        kept = []
        for slab in word_slabs(batch.column(batch.num_columns - 1)):
            hashes, starts = shingles(slab)
            some = np.flatnonzero(np.diff(starts))
            values = np.empty((len(some), len(_FACTORS)), dtype="<u4")
            if len(some):
                for k, factor in enumerate(_FACTORS):
                    values[:, k] = np.minimum.reduceat(hashes * factor, starts[some]) >> np.uint64(32)
            own: list = [None] * (len(starts) - 1)
            for at, row in zip(some, values):
                own[at] = row.tobytes()
            kept += own
        columns = [batch.column(i) for i in range(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary())], names=[*batch.schema.names[:-1], "signature"])


def likely_links(batches: Iterator[pa.RecordBatch], least: list[int]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each bucket value by value, dropping pairs on the way.

    The survivors of a bucket come out as a tree (row, root), not as pairs.
    """
    cell = ["band", "_low", "_high"]
    for table in whole_groups(batches, cell):
        group, rows, chunk = group_numbers(table, cell), table.column("row").to_numpy(), table.column("_chunk").to_numpy()
        across = (table.column("_low").to_numpy() != table.column("_high").to_numpy())
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype="<u4").reshape(len(rows), -1)
        labels = np.arange(len(rows))
        found = []
        for apart in range(1, len(rows)):
            first = np.flatnonzero(group[apart:] == group[:-apart])
            if not len(first):
                break
            first = first[~across[first] | (chunk[first] != chunk[first + apart])]
            equal = np.zeros(len(first), dtype=np.int64)
            for step, needed in enumerate(least):
                part = slice(step * BAND_VALUES, (step + 1) * BAND_VALUES)
                equal += (values[first, part] == values[first + apart, part]).sum(axis=1)
                alive = equal >= needed
                first, equal = first[alive], equal[alive]
            found.append(np.stack([first, first + apart]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
        while True:
            lower = labels.copy()
            np.minimum.at(lower, b, labels[a])
            np.minimum.at(lower, a, labels[b])
            lower = lower[lower]
            if (lower == labels).all():
                break
            labels = lower
        moved = np.flatnonzero(labels != np.arange(len(rows)))
        yield pa.RecordBatch.from_arrays([pa.array(rows[moved]), pa.array(rows[labels[moved]])], names=["a", "b"])


def exact_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Compare the shingle sets of each cell: per row, its links and the root of its tree."""
    cell = ["component", "_low", "_high"]
    for table in whole_groups(batches, cell):
        sets: list[np.ndarray] = []
        for slab in word_slabs(table.column("text").combine_chunks()):
            hashes, starts = shingles(slab)
            sets += [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:])]
        rows, copies, chunks = (table.column(c).to_numpy() for c in ("row", "copies", "_chunk"))
        edges = np.flatnonzero(np.diff(group_numbers(table, cell), prepend=-1, append=-1))
        for start, stop in zip(edges, edges[1:]):
            order = start + np.argsort(rows[start:stop])
            own = [sets[i] for i in order]
            sizes = np.array([len(x) for x in own])
            common = shared_counts(own)
            linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
            np.fill_diagonal(linked, False)
            if table.column("_low")[int(start)] != table.column("_high")[int(start)]:
                linked &= chunks[order][:, None] != chunks[order][None, :]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (rows[order], linked @ copies[order], rows[order][joined_labels(linked)])],
                names=["row", "links", "root"],
            )


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share, a bounded slice of values at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, value, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[value] > 1
    owner, value = owner[shared], np.unique(value[shared], return_inverse=True)[1]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(value[-1]) + 1 if len(value) else 0, 4096):
        a, b = np.searchsorted(value, [start, start + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[owner[a:b], value[a:b] - start] = 1
        common += part @ part.T
    return common


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, row: str | None = None) -> DataFrame:
    """Link texts whose sets of 5-word shingles have a Jaccard similarity of at least
    ``similarity``, and name the classes that the links join.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, ``n_links`` (other rows linked directly), ``class_id`` (the
    smallest doc_id reachable) and ``kept`` (true for one row of each class). Equal texts
    link; a text of under five words has one shingle, made of all of them. NULL texts
    and texts without words link with nothing. Repeated rows are rows of their own.
    ``row`` names a column of unique whole numbers to return as ``row`` with the rest.

    Equal texts are compared once, with their number. Texts that share a band of MinHash
    values are compared value by value, as long as they are likely enough to be similar;
    the groups that remain are compared exactly. Large buckets and groups are dealt into
    cells, so no task holds a whole one, and no pairs are written, only trees and counts.
    """
    least = least_matches(similarity)
    kind = docs.schema["doc_id"].dataType.simpleString()
    number = F.col(row) if row else F.monotonically_increasing_id()
    keyed = docs.select(number.alias("row"), "doc_id", content_key("text").alias("key"), "text")
    signed = stored(
        keyed.select("row", "doc_id", F.col("key.a").alias("key_a"), F.col("key.b").alias("key_b"), "text")
        .mapInArrow(signatures, f"row long, doc_id {kind}, key_a long, key_b long, signature binary"),
        "signed",
    )
    key = ["key_a", "key_b"]
    texts = stored(
        signed.where("signature is not null")
        .groupBy(*key)
        .agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")),
        "texts",
    )
    width = 4 * BAND_VALUES
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width)) for i in range(BANDS)))
    buckets = texts.select("row", F.explode(bands).alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("band")
    met = stored(dealt_into_cells(stored(buckets.join(shared, "band"), "buckets"), "band", "row", CELL_ROWS), "met")
    likely = (
        met.join(texts.select("row", "signature"), "row")
        .repartition("band", "_low", "_high")
        .sortWithinPartitions("band", "_low", "_high", "row")
        .mapInArrow(lambda batches: likely_links(batches, least), "a long, b long")
    )
    groups = components(likely)
    groups = stored(groups.union(groups.select("component", "component").distinct()).toDF("row", "component"), "groups")
    members = dealt_into_cells(groups.join(texts.drop("signature"), "row"), "component", "row", CELL_ROWS)
    wanted = groups.join(texts, "row").select(*key)
    full = (
        keyed.select(F.col("key.a").alias("key_a"), F.col("key.b").alias("key_b"), "text")
        .join(wanted, key, "left_semi")
        .groupBy(*key)
        .agg(F.first("text").alias("text"))
    )
    found = stored(
        members.join(full, key)
        .repartition("component", "_low", "_high")
        .sortWithinPartitions("component", "_low", "_high", "row")
        .mapInArrow(lambda batches: exact_links(batches, similarity), "row long, links long, root long"),
        "links",
    )
    joined = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    named = (
        texts.drop("signature")
        .join(links, "row", "left")
        .join(joined.withColumnRenamed("node", "row"), "row", "left")
        .select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "row").alias("component"))
    )
    return with_class_ids(signed.drop("signature").join(named, key, "left").drop(*key), "doc_id", "class_id", row is not None)


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents (doc_id, text and any columns) without those similar to a kept one."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    dropped = similar_texts(numbered, similarity, "_row").where("not kept").select(F.col("row").alias("_row"))
    return numbered.join(dropped, "_row", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of similar texts among all documents of the folder."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"))
