"""Removal of passages that repeat byte for byte, across documents and within them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.rows import stored
from emberline.llm.text import range_hash, running_sums, text_slabs

MATCH_BYTES = 100
#: Every match holds the same smallest anchor of this many bytes, wherever it stands.
#: Long enough that everyday phrases rarely share one.
ANCHOR_BYTES = 24
WINDOWS_PER_TASK = 200_000
#: Windows of one anchor that a task compares together, about 100 MB of them.
WINDOWS_PER_ANCHOR = 1_000_000
BATCH_WINDOWS = 16_384
LAST = (1 << 63) - 1

STRETCH = "doc long, text_key long, start int, windows int, anchor long, content long, again boolean"


def stretches(batches: Iterator[pa.RecordBatch], size: int = MATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut every text into stretches of windows of ``size`` bytes with the same anchor.

    The anchor of a window is the smallest, by hash, of the short strings in it. Equal
    windows have equal anchors, so all copies of a window meet under its anchor.
    ``again``: the document holds the same stretch further up.
    """
    bases = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
    reach = size - ANCHOR_BYTES + 1
    for batch in batches:
        docs, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for first, data, ends in text_slabs(batch.column(2)):
            if len(data) < size:
                continue
            places = np.arange(len(data) - ANCHOR_BYTES + 1)
            sums = running_sums(data, bases[0])
            short = range_hash(sums, places, places + ANCHOR_BYTES, bases[0])
            bits = np.uint64(int(len(data)).bit_length())
            least = (short >> bits << bits) | places.astype(np.uint64)
            span = 1
            while span * 2 <= reach:
                least = np.minimum(least[:-span], least[span:])
                span *= 2
            if span < reach:
                least = np.minimum(least[: len(least) - (reach - span)], least[reach - span :])
            anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            owner = np.searchsorted(ends, np.arange(len(anchor)), side="right") - 1
            valid = np.arange(len(anchor)) + size <= ends[owner + 1]
            new = np.ones(len(anchor), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            start = np.flatnonzero(new & valid)
            if not len(start):
                continue
            run = np.add.reduceat(valid.astype(np.int64), np.flatnonzero(new))[valid[new]]
            text = owner[start]
            name = short[anchor[start]].view(np.int64)
            content = range_hash(running_sums(data, bases[1]), start, start + run + size - 1, bases[1]).view(np.int64)
            order = np.lexsort((start, content, name, text))
            again = np.zeros(len(start), dtype=bool)
            a, b = order[1:], order[:-1]
            again[a] = (text[a] == text[b]) & (name[a] == name[b]) & (content[a] == content[b])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs[first + text]),
                    pa.array(keys[first + text]),
                    pa.array((start - ends[text]).astype(np.int32)),
                    pa.array(run.astype(np.int32)),
                    pa.array(name),
                    pa.array(content),
                    pa.array(again),
                ],
                names=[x.split()[0] for x in STRETCH.split(", ")],
            )


class SuffixLevels:
    """Sorted arrays of text windows in sizes that double, as batches come in.

    A new batch is sorted, scanned against each level for windows that came earlier,
    and joins as a level of its own; levels of like size are merged.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, windows: np.ndarray) -> np.ndarray:
        """Take windows in order of appearance; true where one appeared before."""
        order = np.argsort(windows, kind="stable")
        ranked = windows[order]
        known = np.zeros(len(windows), dtype=bool)
        known[1:] = ranked[1:] == ranked[:-1]
        fresh = np.flatnonzero(~known)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, ranked[fresh]), len(level) - 1)
            known[fresh[level[at] == ranked[fresh]]] = True
            fresh = fresh[~known[fresh]]
        # every copy of a window that an earlier level holds is a repeat
        if len(fresh):
            self.levels.append(ranked[fresh])
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            self.levels.append(np.sort(np.concatenate([self.levels.pop(), self.levels.pop()]), kind="stable"))
        out = np.empty(len(windows), dtype=bool)
        out[order] = known
        return out


def stretch_bytes(batches: Iterator[pa.RecordBatch], size: int = MATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches wanted of each text (``s``: start, windows, anchor, crowded)."""
    for batch in batches:
        wanted = batch.column("s")
        start, windows, anchor, crowded = wanted.flatten().flatten()
        owner = pc.list_parent_indices(wanted)
        texts = [memoryview(text.as_buffer()) for text in batch.column("text").cast(pa.large_binary())]
        ends = start.to_numpy() + windows.to_numpy() + (size - 1)
        cut = [bytes(texts[text][begin:end]) for text, begin, end in zip(owner.to_pylist(), start.to_pylist(), ends.tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(owner), batch.column("text_key").take(owner), start, windows, anchor, crowded, pa.array(cut, pa.binary())],
            names=["doc", "text_key", "start", "windows", "anchor", "crowded", "bytes"],
        )


def repeated_windows(batches: Iterator[pa.RecordBatch], size: int = MATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of windows (doc, text_key, from, to in bytes) that appeared earlier.

    Rows come sorted by document and start, with the bytes of their stretch.
    """
    index = SuffixLevels()
    for whole in batches:
        sizes = np.cumsum(whole.column("windows").to_numpy())
        first = 0
        while first < len(whole):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + BATCH_WINDOWS)))
            batch = whole.slice(first, last - first)
            first = last
            counts = batch.column("windows").to_numpy().astype(np.int64)
            data = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), dtype=np.uint8)
            owner = np.repeat(np.arange(len(counts)), counts)
            inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            place = inner + np.repeat(np.cumsum(counts + size - 1) - (counts + size - 1), counts)
            view = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, size)[place]).view(f"S{size}").ravel()
            seen = np.flatnonzero(index.add(view))
            breaks = np.flatnonzero((np.diff(seen, prepend=-2) != 1) | (np.diff(owner[seen], prepend=-1) != 0))
            lasts = np.append(breaks[1:], len(seen))[: len(breaks)] - 1
            begin, end = seen[breaks], seen[lasts]
            rows = pa.array(owner[begin])
            start = batch.column("start").to_numpy()[owner[begin]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(rows),
                    batch.column("text_key").take(rows),
                    pa.array((start + inner[begin]).astype(np.int32)),
                    pa.array((start + inner[end] + size).astype(np.int32)),
                ],
                names=["doc", "text_key", "from", "to"],
            )


def dealt_stretches(text: DataFrame, wanted: DataFrame, size: int = MATCH_BYTES) -> DataFrame:
    """The stretches ``wanted`` (doc, text_key, start, windows, anchor) of ``text`` with their
    bytes, dealt so that equal windows share a partition, in order of appearance.

    Stretches are dealt by anchor. Where a passage is shared by very many documents, its
    anchors have more windows than one task can hold: those are dealt one by one, by
    their own bytes.
    """
    tasks = max(1, (wanted.agg(F.sum("windows")).first()[0] or 0) // WINDOWS_PER_TASK)
    crowded = wanted.groupBy("anchor").agg(F.sum("windows").alias("_all")).where(F.col("_all") > WINDOWS_PER_ANCHOR)
    starts = F.when(F.col("crowded"), F.sequence("start", F.col("start") + F.col("windows") - 1)).otherwise(F.array("start"))
    pieces = (
        wanted.join(F.broadcast(crowded.select("anchor", F.lit(True).alias("_crowded"))), "anchor", "left")
        .withColumn("crowded", F.coalesce("_crowded", F.lit(False)))
        .select("doc", "text_key", F.explode(starts).alias("start"), F.when(F.col("crowded"), 1).otherwise(F.col("windows")).alias("windows"), "anchor", "crowded")
        .groupBy("doc", "text_key")
        .agg(F.collect_list(F.struct("start", "windows", "anchor", "crowded")).alias("s"))
    )
    shape = "doc long, text_key long, start int, windows int, anchor long, crowded boolean, bytes binary"
    return (
        text.dropDuplicates(["doc", "text_key"])
        .join(pieces, ["doc", "text_key"])
        .mapInArrow(lambda batches: stretch_bytes(batches, size), shape)
        .repartition(tasks, "anchor", F.when(F.col("crowded"), F.xxhash64("bytes")))
        .sortWithinPartitions("doc", "start")
    )


def repeated_spans(docs: DataFrame, size: int = MATCH_BYTES) -> DataFrame:
    """Byte ranges of ``docs`` (doc, text_key, text) covered by a string of ``size`` bytes
    that also starts earlier: in a smaller ``doc``, or further up in the same one.

    Ranges may touch and overlap. Most stretches repeat as a whole or not at all, which
    their hashes tell. Only where an anchor stands in different surroundings are bytes
    compared: one copy of each such stretch goes through suffix arrays, which are
    partitioned by anchor, and by window where an anchor has too many, and grow in levels.
    """
    text = docs.select("doc", "text_key", "text")
    cut = text.mapInArrow(lambda batches: stretches(batches, size), STRETCH)
    # written first, so that the join below can split an anchor that holds much of the corpus
    anchors = stored(
        cut.groupBy("anchor")
        .agg(
            F.min("doc").alias("_first"),
            F.count(F.lit(1)).alias("_uses"),
            (F.min("content") != F.max("content")).alias("_varied"),
        )
        .where("_uses > 1")
        .drop("_uses"),
        "anchors",
    )
    hits = stored(cut.join(anchors, "anchor").where("_varied or again or doc > _first"), "stretches")
    end = (F.col("start") + F.col("windows") + size - 1).cast("int")
    firsts = stored(hits.where("_varied").groupBy("anchor", "content").agg(F.min("doc").alias("_first")), "firsts")
    varied = hits.where("_varied").drop("_first").join(firsts, ["anchor", "content"])
    whole = hits.where("not _varied").select("doc", "text_key", "start", end.alias("to")).union(
        varied.where("again or doc > _first").select("doc", "text_key", "start", end)
    )
    open_ = stored(varied.where("not again and doc = _first").select("doc", "text_key", "start", "windows", "anchor"), "open")
    compared = dealt_stretches(text, open_, size).mapInArrow(
        lambda batches: repeated_windows(batches, size), "doc long, text_key long, from int, to int"
    )
    return whole.toDF("doc", "text_key", "from", "to").union(compared)


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the ranges out of each text: its bytes, those removed, the runs they form and the rest."""
    for batch in batches:
        sizes, removed, runs, rest = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, at, gone, count, kept = (text.as_py() or "").encode(), 0, 0, 0, []
            reached = -1
            for span in spans.as_py() or []:
                if span["from"] > reached:
                    kept.append(data[at : span["from"]])
                    count += 1
                    at = span["from"]
                if span["to"] > at:
                    gone += span["to"] - at
                    at = span["to"]
                reached = max(reached, at)
            kept.append(data[at:])
            sizes.append(len(data))
            removed.append(gone)
            runs.append(count)
            rest.append(b"".join(kept))
        columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(rest, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def deduplicated_passages(docs: DataFrame, size: int = MATCH_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that also starts earlier.

    ``docs`` has ``doc_id`` (a whole number) and ``text``. Earlier means a smaller doc_id,
    or further up in the same document; strings are judged on the input, overlaps count,
    and matches never cross documents. Returns per row doc_id, n_bytes, n_removed, n_spans
    (runs removed) and ``kept``, the remaining bytes. NULL text counts as empty. Documents
    without an id come last. Rows that share an id remove nothing from one another.
    """
    keyed = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64("text").alias("text_key"), "text"
    )
    spans = repeated_spans(keyed, size).groupBy("doc", "text_key").agg(F.sort_array(F.collect_set(F.struct("from", "to"))).alias("spans"))
    return (
        keyed.join(spans, ["doc", "text_key"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(without_repeats, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document of the folder without repeated passages, as a checksum."""
    found = deduplicated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
