"""Quality scores by co-training: a classifier that reads the text and one that sees only
a page's metadata teach each other, and their calibrated views are combined."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.rows import stored
from emberline.llm.text import text_slabs, word_slabs

#: Labelled rows that the classifiers are fitted on, at most. Unlabelled ones all teach.
TRAINING_ROWS = 8_000
ROUNDS = 4
#: Pseudo-labels come from rows that a view is this sure of.
CONFIDENT = 0.95
KEEP_FROM = 0.5
METADATA = ("lang", "source", "n_chars")
METADATA_SLOTS = 64

#: Kinds of bytes whose shares describe a text: name and members.
KINDS = {
    "lower": range(97, 123),
    "upper": range(65, 91),
    "digit": range(48, 58),
    "space": [9, 11, 12, 13, 32],
    "line": [10],
    "sentence": b".,;:?'\"()-",
    "exclamation": b"!",
    "bar": b"|<>{}[]\\/=_~^",
    "symbol": b"#$%&*+@`",
    "beyond": range(128, 256),
}


def text_shape(text: pa.Array) -> np.ndarray:
    """What the text itself shows: shares of kinds of bytes, how varied its words are,
    how long words and text are. One row per text; NULL counts as empty."""
    kind = np.zeros(256, dtype=np.int64)
    for number, members in enumerate(KINDS.values()):
        kind[list(members)] = number
    out = np.zeros((len(text), len(KINDS) + 4))
    for first, data, ends in text_slabs(text):
        count = len(ends) - 1
        owner = np.repeat(np.arange(count), np.diff(ends))
        shares = np.bincount(owner * len(KINDS) + kind[data], minlength=count * len(KINDS)).reshape(count, -1)
        out[first : first + count, : len(KINDS)] = np.sqrt(shares / np.maximum(np.diff(ends), 1)[:, None])
        out[first : first + count, -1] = np.log1p(np.diff(ends))
    for slab in word_slabs(text):
        counts = np.diff(slab.starts)
        owner = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((slab.words, owner))
        words, owner = slab.words[order], owner[order]
        new = np.ones(len(words), dtype=bool)
        new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
        varied = np.bincount(owner[new], minlength=len(counts))
        rows = slice(slab.first, slab.first + len(counts))
        # a text of n words drawn from everyday speech has about n^0.8 different ones
        out[rows, -4] = np.log1p(varied) - 0.8 * np.log1p(counts)
        out[rows, -3] = out[rows, -1] - np.log1p(counts)
        out[rows, -2] = np.log1p(counts)
    return out


def views_of(shape: np.ndarray, *metadata: pa.Array) -> list[np.ndarray]:
    """What each of the two classifiers sees of the same rows."""
    return [np.concatenate([shape, shape**2], axis=1), metadata_view(*metadata)]


def metadata_view(lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """What is known without reading: language and source, hashed, and the stated length."""
    out = np.zeros((len(lang), METADATA_SLOTS + 2))
    for salt, column in enumerate((lang, source)):
        for row, value in enumerate(column.to_pylist()):
            slot = sum((i + 1 + 7 * salt) * b for i, b in enumerate(str(value).encode()))
            out[row, slot % METADATA_SLOTS] = 1
    length = np.log1p(np.nan_to_num(n_chars.cast(pa.float64()).to_numpy(zero_copy_only=False).astype(float)).clip(0))
    out[:, -2:] = np.stack([length, length**2], axis=1)
    return out


class Linear:
    """Logistic regression on standardised features, by Newton's method."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.weights = np.zeros(x.shape[1] + 1)
        self.learn(x, y)

    def learn(self, x: np.ndarray, y: np.ndarray, slope: np.ndarray | float = 0.0, curve: np.ndarray | float = 0.0) -> None:
        """Fit to the rows, and to others of which only the parabola above their loss is
        known: its ``slope`` and ``curve`` at the present weights."""
        z, start = self.standard(x), self.weights
        ridge = np.append(np.ones(x.shape[1]), 1e-6)
        curve = curve + np.zeros((len(start), len(start)))
        for _ in range(25):
            p = chance(np.clip(z @ self.weights, -30, 30))
            down = z.T @ (p - y) + ridge * self.weights + slope + curve @ (self.weights - start)
            bend = (z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge) + curve
            step = np.linalg.solve(bend, down)
            self.weights = self.weights - step / max(1.0, np.abs(step).max())

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([np.clip((x - self.mean) / self.scale, -8, 8), np.ones((len(x), 1))], axis=1)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.standard(x) @ self.weights, -30, 30)


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit))


def split_apart(label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows to learn from, and a fifth of either label to weigh the classifiers by.
    The only row with a label is in both."""
    taught, apart = [], []
    for value in (0, 1):
        rows = np.random.default_rng(1).permutation(np.flatnonzero(label == value))
        apart.append(rows[::5])
        taught.append(np.delete(rows, np.s_[::5]) if len(rows) > 1 else rows)
    return np.concatenate(taught), np.concatenate(apart)


def lessons(rows: DataFrame, models: list[Linear], trusted: list[tuple[bool, bool]]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """What each view learns from the rows that the other is sure about: their number, and
    slope and curve of the parabola above their loss.

    ``trusted`` says of each view whether its verdicts "bad" and "good" count. Every row is
    read where it lies; only sums travel.
    """
    sizes = [len(m.weights) for m in models]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(1 + n + n * n) for n in sizes]
        for batch in batches:
            views = views_of(np.array(batch.column("shape").to_pylist()).reshape(len(batch), -1), *map(batch.column, METADATA)) if len(batch) else None
            for own, other in ((0, 1), (1, 0)) if views else ():
                p = chance(models[other].logit(views[other]))
                sure = (trusted[other][0] & (p <= 1 - CONFIDENT)) | (trusted[other][1] & (p >= CONFIDENT))
                z = models[own].standard(views[own][sure])
                error = chance(np.clip(z @ models[own].weights, -30, 30)) - (p[sure] > 0.5)
                total[own] += np.concatenate([[sure.sum()], z.T @ error, (z.T @ z).ravel() / 4])
        values = np.concatenate(total)
        some = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(values[some])], names=["place", "value"])

    # decimals, so that the order in which tasks end changes nothing
    summed = rows.mapInArrow(sums, "place int, value double").groupBy("place").agg(F.sum(F.col("value").cast("decimal(28,8)")).cast("double").alias("value"))
    found = summed.toPandas()
    values = np.zeros(sum(1 + n + n * n for n in sizes))
    values[found["place"]] = found["value"]
    parts = np.split(values, [1 + sizes[0] + sizes[0] ** 2])
    return [(v[0], v[1 : n + 1], v[n + 1 :].reshape(n, n)) for v, n in zip(parts, sizes)]


def co_train(views: list[np.ndarray], label: np.ndarray, unlabelled: DataFrame) -> tuple[list[Linear], Linear]:
    """Fit one classifier per view and one that combines them.

    In each round, a view learns from the labels and from what the other view is sure
    about among all unlabelled rows; a view is asked only for what it has shown to get
    right on labelled rows kept apart. However many they are, unlabelled rows weigh at
    most half as much as the labelled ones.
    """
    taught, apart = split_apart(label)
    models = [Linear(v[taught], label[taught]) for v in views]
    for _ in range(ROUNDS):
        trusted = []
        for model, view in zip(models, views):
            p = chance(model.logit(view[apart]))
            by = (p <= 1 - CONFIDENT, p >= CONFIDENT)
            trusted.append(tuple(bool(b.any() and (label[apart][b] == verdict).mean() >= CONFIDENT) for verdict, b in enumerate(by)))
        if not any(map(any, trusted)):
            break
        for model, view, (count, slope, curve) in zip(models, views, lessons(unlabelled, models, trusted)):
            weight = 0.5 * min(1.0, len(taught) / max(count, 1.0))
            model.learn(view[taught], label[taught], weight * slope, weight * curve)
    both = np.stack([m.logit(v) for m, v in zip(models, views)], axis=1)
    return models, Linear(both[apart], label[apart])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher for likelier good) to every row of ``docs``.

    ``docs`` has doc_id, text, lang, source and n_chars, of which any may be NULL, and may
    have more columns, which stay; one named ``quality_score`` is replaced. ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad; other values are left out). Without labels of
    both kinds every score is 1. Texts are read whole, once to learn and once to be scored.
    """
    docs = docs.drop("quality_score")
    names = docs.columns

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shape = pa.array(list(text_shape(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], shape], names=["doc_id", *METADATA, "shape"])

    plain = docs.select("text", "doc_id", *METADATA)
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    kinds = known.agg(F.count_distinct("label")).first()[0]
    if kinds < 2:
        return docs.withColumn("quality_score", F.lit(1.0))
    seen = stored(plain.mapInArrow(shapes, plain.drop("text").withColumn("shape", F.array(F.lit(0.0))).schema), "text-shapes")
    some = known.orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_ROWS)
    sample = seen.join(F.broadcast(some), "doc_id").orderBy("doc_id", "label", "shape", *METADATA).toArrow().combine_chunks()
    label = sample.column("label").to_numpy()
    if len(np.unique(label)) < 2:
        return docs.withColumn("quality_score", F.lit(1.0))
    columns = [pa.chunked_array(sample.column(c)).combine_chunks() for c in METADATA]
    views = views_of(np.array(sample.column("shape").to_pylist()), *columns)
    models, combined = co_train(views, label, seen.join(known, "doc_id", "left_anti"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = views_of(text_shape(batch.column(names.index("text"))), *(batch.column(names.index(c)) for c in METADATA))
            values = chance(combined.logit(np.stack([m.logit(v) for m, v in zip(models, both)], axis=1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*names, "quality_score"])

    return docs.mapInArrow(score, docs.withColumn("quality_score", F.lit(0.0)).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document of the folder, and whether it is good enough to keep."""
    scored = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= KEEP_FROM).alias("keep"))
