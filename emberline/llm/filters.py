"""What each quality filter removes that no other would, in every order of the filters.

Five filters are run one after the other over a corpus. What a filter removes depends on
those before it, so its worth cannot be read off one run. Each document is therefore
tested once against all five; the 120 orders are then worked out from how many documents
fail each combination of filters.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.rows import stored

#: A: short, B: repetitive, C: shouting, D: markup, E: a copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
MARKUP = r"[#$%&*|]"
SPACE = r"[ \t-\r]+"

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def failed_alone(docs: DataFrame) -> DataFrame:
    """Add ``failed``: the bits of the filters A to D, which look at one text alone."""
    measured = docs.withColumn("_words", F.array_remove(F.split("text", SPACE), "")).select(
        *docs.columns,
        F.size("_words").alias("_n"),
        F.size(F.array_distinct("_words")).alias("_distinct"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("_capitals"),
    )

    def when(condition: Column, letter: str) -> Column:
        return F.when(condition, bit(letter)).otherwise(0)

    failed = (
        when(F.col("_n") < MIN_WORDS, "A")
        + when(100 * F.col("_distinct").cast("long") < MIN_DISTINCT_PERCENT * F.col("_n").cast("long"), "B")
        + when(100 * F.col("_capitals").cast("long") > MAX_CAPITAL_PERCENT * F.length("text").cast("long"), "C")
        + when(F.col("text").rlike(MARKUP), "D")
    )
    return measured.select(*docs.columns, failed.alias("failed"))


def copies_of_earlier(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``hash`` of the texts that a smaller doc_id also has, told by a join on
    the hash, the exact text and a smaller id.

    Only texts whose hash several ids share are compared, and only with the first id that
    has them, so a text copied very often costs no more than its rows.
    """
    shared = (
        texts.groupBy("hash")
        .agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
        .where("_first < _last")
        .select("hash")
    )
    suspects = stored(texts.select("doc_id", "hash", "text").join(shared, "hash", "left_semi"), "suspects")
    first = stored(suspects.groupBy("hash", "text").agg(F.min("doc_id").alias("first")), "first")
    same = (suspects["hash"] == first["hash"]) & (suspects["text"] == first["text"])
    return suspects.join(first, same & (first["first"] < suspects["doc_id"]), "left_semi").select("doc_id", "hash")


def outcomes(spark: SparkSession) -> DataFrame:
    """For every order of the filters, step and combination of failed filters: what becomes of
    a document at that step. ``shapley`` counts the orders in which the step's filter would
    be the first to remove it. 19,200 rows, whatever the corpus."""
    rows = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, letter in enumerate(order, 1):
            own = bit(letter)
            for failed in range(1 << len(FILTERS)):
                fails, gone = bool(failed & own), bool(failed & earlier)
                rows.append(
                    (
                        "".join(order),
                        step,
                        failed,
                        not fails and not gone,
                        fails and not gone,
                        fails and gone,
                        failed == own,
                        120 // failed.bit_count() if fails else 0,
                    )
                )
            earlier |= own
    return spark.createDataFrame(
        rows,
        "filter_order string, step int, failed int, kept boolean, removed boolean, redundant boolean, "
        "alone boolean, orders long",
    )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters over ``docs`` (doc_id, text, lang), one row for each language
    (``part``, NULL being the empty string), order of the filters and step.

    ``kept`` documents pass this step, ``removed`` ones fall here, ``redundant`` ones fail
    this filter but fell earlier, ``unique_fails`` fail no other filter. Of the removed,
    ``good_lost`` are labelled as good and ``toxic_lost`` as toxic (``labels``: doc_id,
    quality, toxic; several labels of one document count as their highest). ``shapley`` sums
    what the filter removes over all orders. A filter that removes nothing has zeros.

    NULL text counts as empty. Repeated rows count each time; they are no copies of an
    earlier document, nor is a document without id. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    tested = stored(failed_alone(texts).drop("text"), "tested")
    failures = (
        tested.where("failed > 0").select("doc_id", "hash", "failed")
        .union(copies_of_earlier(texts).select("doc_id", "hash", F.lit(bit("E"))))
        .groupBy("doc_id", "hash")
        .agg(F.bit_or("failed").alias("_all"))
    )
    judged = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    combinations = (
        tested.join(failures, ["doc_id", "hash"], "left")
        .join(judged, "doc_id", "left")
        .groupBy("part", F.coalesce("_all", "failed").alias("failed"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )

    def total(value: str, condition: str) -> Column:
        return F.sum(F.when(F.col(condition), F.col(value)).otherwise(0))

    return (
        combinations.join(F.broadcast(outcomes(docs.sparkSession)), "failed")
        .groupBy("part", "filter_order", "step")
        .agg(
            total("n", "kept").alias("kept"),
            total("n", "removed").alias("removed"),
            total("n", "redundant").alias("redundant"),
            total("n", "alone").alias("unique_fails"),
            total("good", "removed").alias("good_lost"),
            total("toxic", "removed").alias("toxic_lost"),
            F.sum(F.col("n") * F.col("orders")).alias("shapley"),
        )
        .select("part", "filter_order", "step", *COUNTS)
    )


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over every document of the folder."""
    return filter_interactions(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    )
