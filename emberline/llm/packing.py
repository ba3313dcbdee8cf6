"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents are tokenized where they lie and cut only when they exceed a sequence.
Packing needs nothing but lengths, and there are at most ``capacity`` of those, so
the plan is made on a histogram of lengths (never more than ``capacity`` numbers,
whatever the corpus) and then laid over the rows by their rank within a length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.rows import stored, with_running_start
from emberline.llm.tokens import load_encoder

CAPACITY = 1024
END_OF_DOCUMENT = 2
VOCABULARY = "byte_bpe_50k.json"

PIECES = "row long, doc_id {}, piece int, start long, length int, tokens binary"


def tokenized_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut what exceeds one sequence.

    One row per piece: ``row`` (unique per input row), doc_id, ``piece`` from 0,
    ``start`` (tokens of the document before it), ``length`` and ``tokens``
    (little-endian unsigned 32-bit ids, the last of a document being ``end_id``).
    A longer document becomes pieces of ``capacity`` tokens, its first piece taking
    the remainder. NULL text counts as empty and yields the end id alone. Repeated
    rows are packed as often as they occur; other columns are ignored.
    ``vocabulary`` is a tokenizer file that every executor can open.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            rows, ids = batch.column(0).to_pylist(), batch.column(1)
            texts = batch.column(2)
            source, piece, starts, lengths, tokens = [], [], [], [], []
            held = 0
            for at in range(len(rows)):
                own = np.concatenate([np.array(encode(texts[at].as_py() or ""), dtype="<u4"), end])
                first = len(own) % capacity or capacity
                edges = [0, *range(first, len(own) + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    source.append(at)
                    piece.append(k)
                    starts.append(a)
                    lengths.append(b - a)
                    tokens.append(own[a:b].tobytes())
                held += len(own)
                if held > 4_000_000 or at + 1 == len(rows):
                    take = pa.array(source, pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(take),
                            ids.take(take),
                            pa.array(piece, pa.int32()),
                            pa.array(starts, pa.int64()),
                            pa.array(lengths, pa.int32()),
                            pa.array(tokens, pa.binary()),
                        ],
                        names=["row", "doc_id", "piece", "start", "length", "tokens"],
                    )
                    source, piece, starts, lengths, tokens = [], [], [], [], []
                    held = 0

    plain = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return plain.mapInArrow(cut, PIECES.format(docs.schema["doc_id"].dataType.simpleString()))


def plan_bins(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Pack a histogram of lengths into bins of capacity ``len(counts) - 1``.

    ``counts[n]`` items have length n. Returns (lengths in one bin, bins alike).
    A bin is filled greedily with the longest items that fit; then, as long as it
    packs more tightly, its smallest item gives way to two unpacked items that fill
    the widened gap better. Bins that come out alike are made at once, so the work
    depends on how many lengths exist, not on how many items.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    lengths = np.arange(capacity + 1)
    plan = []
    while left.any():
        free = left.copy()
        # longest available length that is at most n, by n
        fitting = np.maximum.accumulate(np.where(free > 0, lengths, 0))
        inside: list[int] = []
        gap = capacity

        def put(n: int, sign: int = 1) -> None:
            nonlocal fitting
            free[n] -= sign
            if free[n] == 0 or (sign < 0 and free[n] == 1):
                fitting = np.maximum.accumulate(np.where(free > 0, lengths, 0))

        while gap and (n := int(fitting[gap])):
            inside.append(n)
            put(n)
            gap -= n
        while gap and len(inside) > 1:
            smallest = min(inside)
            wide = gap + smallest
            first = lengths[1:wide][free[1:wide] > 0]
            if not len(first):
                break
            second = fitting[wide - first]
            alone = (second == first) & (free[first] < 2)
            if alone.any():
                below = np.concatenate([[0], fitting])
                second = np.where(alone, below[first], second)
            together = np.where(second > 0, first + second, 0)
            best = int(together.argmax())
            if together[best] <= smallest:
                break
            inside.remove(smallest)
            put(smallest, -1)
            for n in (int(first[best]), int(second[best])):
                inside.append(n)
                put(n)
            gap = wide - int(together[best])
        kinds, uses = np.unique(inside, return_counts=True)
        alike = int((left[kinds] // uses).min())
        left[kinds] -= alike * uses
        plan.append((sorted(inside, reverse=True), alike))
    return plan


def packed(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (places are gapless from 0) to every piece.

    ``pieces`` holds a ``length`` of 1 to ``capacity``, should be a stored table and
    may carry any other columns; ``order`` names columns that tell its rows apart.
    An empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    taken = np.zeros(capacity + 1, dtype=np.int64)
    runs, sequence = [], 0
    for inside, bins in plan_bins(counts):
        places: dict[int, list[int]] = {}
        offset = 0
        for n in inside:
            places.setdefault(n, []).append(offset)
            offset += n
        for n, offsets in places.items():
            start = int(taken[n])
            taken[n] += bins * len(offsets)
            runs.append((n, start, int(taken[n]), bins, sequence, offsets))
        sequence += bins
    slots = spark.createDataFrame(
        runs, "length int, _from long, _to long, _bins long, _first long, _offsets array<long>"
    )
    ranked = with_running_start(pieces, "length", F.lit(1), order, "_rank", int(counts.sum()))
    place = F.col("_rank") - F.col("_from")
    return (
        # at most a few thousand runs: lengths are bounded by the capacity
        ranked.join(F.broadcast(slots), "length")
        .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
        .withColumn("sequence_id", F.col("_first") + place % F.col("_bins"))
        .withColumn("offset", F.get("_offsets", F.floor(place / F.col("_bins")).cast("int")))
        .drop("_rank", "_from", "_to", "_bins", "_first", "_offsets")
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids instead of the ids."""
    pieces = tokenized_pieces(docs, vocabulary, capacity).select(
        "row", "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")
    )
    placed = packed(stored(pieces, "pieces"), ["row", "piece"], capacity)
    return placed.select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        "sequence_id",
        "offset",
    )


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder packed into sequences of 1,024 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
