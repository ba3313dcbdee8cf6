"""Toxicity scores from weak supervision: many small lexicons and patterns vote, a label
model weighs their votes, and a linear classifier learns from its verdicts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.rows import stored
from emberline.llm.text import term_slabs

#: Labelled rows that the voters and the classifier are fitted on, at most.
TRAINING_ROWS = 12_000
#: Words count whole and by their first bytes, for endings vary.
STEMS = (4, 5, 6, 7, 8)
LEXICONS = 16
#: A term enters a lexicon if toxic texts have it this much more often than others (log odds).
LEAST_ODDS = 3.0
#: and if its counts are this much likelier (log) than at the usual share of toxic texts.
LEAST_SURPRISE = 7.0
PATTERNS = (r"!{2,}", r"\b[A-Z]{4,}\b", r"(?i)\byou\b", r"\?{2,}|\?!")
LABEL_TRUST = 0.95
TOXIC_FROM = 0.7


def features(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each labelled text: its label, patterns, different terms, and a key that near copies share."""
    factors = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
    for batch in texts:
        text, toxic = batch.column("text"), batch.column("toxic").cast(pa.float64())
        patterns = pattern_hits(text)
        for first, count, terms, owner in term_slabs(text, STEMS):
            order = np.lexsort((terms, owner))
            own = [np.unique(t) for t in np.split(terms[order], np.searchsorted(owner[order], np.arange(1, count)))]
            keys = [[int((t * k).min().view(np.int64)) if len(t) else 0 for k in factors] for t in own]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.list_(pa.int64())),
                    toxic.slice(first, count),
                    pa.array(patterns[first : first + count].tolist(), pa.list_(pa.bool_())),
                    pa.array([t.view(np.int64) for t in own], pa.list_(pa.int64())),
                ],
                names=["key", "toxic", "patterns", "terms"],
            )


def lexicon_terms(rows: DataFrame, n_bad: int, n_good: int) -> np.ndarray:
    """Terms (sorted) that set toxic texts apart: by log odds over the labelled texts, and
    by so much that chance alone would seldom bring it about."""
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")
    )
    good = F.col("all") - F.col("bad")
    odds = F.log((F.col("bad") + 0.5) / (n_bad + 1)) - F.log((good + 0.5) / (n_good + 1))
    share, usual = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("bad") / F.col("all"))), n_bad / (n_bad + n_good)
    surprise = F.col("bad") * F.log(share / usual) + good * F.log((1 - share) / (1 - usual))
    found = counts.where((surprise >= LEAST_SURPRISE) & (odds >= LEAST_ODDS)).select("term").toArrow().column("term")
    return np.sort(found.to_numpy().astype(np.int64).view(np.uint64))


def label_model(votes: np.ndarray, label: np.ndarray | None = None, rounds: int = 30) -> np.ndarray:
    """The probability that each row is positive, from votes of 1, -1 and 0 (abstains).

    Expectation maximisation over how often each voter casts each vote in either class.
    Voters that err together are not independent witnesses: each one's evidence is
    divided by how much it agrees with the others beyond what the class explains.
    Where rows have a ``label`` (1 or 0), it speaks as one more witness, right with a
    chance of ``LABEL_TRUST``, and says which of the two classes is the positive one.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    centred = votes - votes.mean(axis=0)
    spread = np.sqrt((centred**2).mean(axis=0)) + 1e-9
    alone = 1 / np.clip((centred.T @ centred) / len(votes) / np.outer(spread, spread), 0, 1).sum(axis=1).clip(1)
    positive = np.where((votes @ alone if label is None else label) > 0, 0.9, 0.1)
    witness = 0.0 if label is None else np.where(label > 0, 1, -1) * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    for _ in range(rounds):
        rate = [(np.einsum("n,njv->jv", p, cast) + 0.1) / (p.sum() + 0.3) for p in (positive, 1 - positive)]
        evidence = np.einsum("njv,jv->nj", cast, np.log(rate[0]) - np.log(rate[1]))
        rest = votes - np.outer(positive, rate[0] @ [-1, 0, 1]) - np.outer(1 - positive, rate[1] @ [-1, 0, 1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        weight = 1 / np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1).sum(axis=1).clip(1)
        prior = np.clip(positive.mean(), 1e-3, 1 - 1e-3)
        positive = 1 / (1 + np.exp(-np.clip(evidence @ weight + witness + np.log(prior / (1 - prior)), -30, 30)))
    return positive


def fit_linear(rows: np.ndarray, columns: np.ndarray, size: int, target: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on the presence of features, given as (row, column) pairs."""
    weights, moved = np.zeros(size + 1), np.zeros((2, size + 1))
    for step in range(1, steps + 1):
        score = weights[-1] + np.bincount(rows, weights=weights[columns], minlength=len(target))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.append(np.bincount(columns, weights=error[rows], minlength=size), error.sum()) / len(target)
        slope[:-1] += 1e-5 * weights[:-1]
        moved = 0.9 * moved[0] + 0.1 * slope, 0.99 * moved[1] + 0.01 * slope**2
        weights -= 0.1 * (moved[0] / (1 - 0.9**step)) / (np.sqrt(moved[1] / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def pattern_hits(text: pa.Array) -> np.ndarray:
    """Which of the patterns each text holds."""
    text = text.fill_null("")
    return np.stack([pc.match_substring_regex(text, p).to_numpy(zero_copy_only=False) for p in PATTERNS], axis=1)


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Learn from labelled texts: the terms (sorted), their weights and those of the
    patterns, and the bias. None without texts of both kinds.

    One text of each group of near copies counts, so that none speaks for its group's
    words. Terms are counted in Spark; only what each text shares with the lexicon comes back.
    """
    schema = "key array<bigint>, toxic double, patterns array<boolean>, terms array<bigint>"
    read = labelled.select("text", "toxic").mapInArrow(features, schema)
    rows = stored(read.groupBy("key").agg(F.min(F.struct("toxic", "patterns", "terms")).alias("r")).select("key", "r.*"), "labelled-terms")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad")).first()
    if not size["n"] or size["bad"] in (0, size["n"]):
        return None
    lexicon = lexicon_terms(rows, int(size["bad"]), int(size["n"] - size["bad"]))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [np.flatnonzero(np.isin(lexicon, np.array(t.values, dtype=np.int64).view(np.uint64))) for t in batch.column("terms")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(hits, pa.list_(pa.int64()))], names=["key", "toxic", "patterns", "hits"])

    seen = rows.mapInArrow(shared, "key array<bigint>, toxic double, patterns array<boolean>, hits array<bigint>").toPandas()
    seen = seen.iloc[sorted(range(len(seen)), key=lambda i: tuple(seen["key"][i]))]
    hits, patterns, toxic = list(seen["hits"]), np.stack(list(seen["patterns"])).astype(bool), seen["toxic"].to_numpy()
    row_of, columns = np.repeat(np.arange(len(hits)), [len(h) for h in hits]), np.concatenate(hits).astype(np.int64)
    votes = np.zeros((len(hits), LEXICONS + 1 + len(PATTERNS)))
    votes[row_of, (lexicon[columns] >> np.uint64(7)) % np.uint64(LEXICONS)] = 1
    matched = np.bincount(row_of, minlength=len(hits))
    votes[:, LEXICONS] = np.where(matched == 0, -1, np.where(matched > 2, 1, 0))
    votes[:, LEXICONS + 1 :] = patterns
    likely = label_model(votes, toxic)
    row, column = np.nonzero(patterns)
    size = len(lexicon) + len(PATTERNS)
    weights, bias = fit_linear(np.concatenate([row_of, row]), np.concatenate([columns, column + len(lexicon)]), size, likely)
    return lexicon, weights, bias


def toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher for likelier toxic) to every row of ``docs``.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1, no NULL) and at most a few thousand
    rows; it shapes the lexicons. A column of ``docs`` that is named ``score`` is replaced. Only the text of a document counts, all of it. NULL
    and empty texts get the score of a text that nothing speaks against. Without
    labelled rows of both kinds every score is 0. Other columns of ``docs`` are kept.
    """
    model = fit(labelled)
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    lexicon, weights, bias = model
    first = np.zeros(1 << 16, dtype=bool)
    first[lexicon & np.uint64(0xFFFF)] = True
    docs = docs.drop("score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(names.index("text"))
            total = bias + pattern_hits(text) @ weights[len(lexicon) :]
            for start, count, terms, owner in term_slabs(text, STEMS) if len(lexicon) else ():
                some = np.flatnonzero(first[terms & np.uint64(0xFFFF)])
                at = np.minimum(np.searchsorted(lexicon, terms[some]), len(lexicon) - 1)
                real = lexicon[at] == terms[some]
                pairs = np.unique(owner[some[real]] * len(lexicon) + at[real])
                total[start : start + count] += np.bincount(pairs // len(lexicon), weights=weights[pairs % len(lexicon)], minlength=count)
            values = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder. A third of the documents, by a checksum
    of the id, is held out: their labels are never read."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = (
        spark.read.parquet(f"{folder}/labels.parquet")
        .where(~held_out & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(TRAINING_ROWS)
    )
    scored = toxicity(docs, docs.join(F.broadcast(labels), "doc_id"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
