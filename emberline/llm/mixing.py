"""Mixing sources to target weights, in fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks. The mix has a
number of slots per source; each slot falls into a random output shard, so the
source counts of a shard are multinomial draws given the totals. Slots reach blocks
through a pseudorandom permutation of the source's block numbers, a new one for each
pass over the source, and blocks are joined by number. No word is taken once more
than any other of its source, up to one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.rows import set_aside, stored, with_running_start

BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"
#: Rounds of the swap-or-not shuffle; each halves what is left of the old order.
ROUNDS = 24
SLOTS_PER_ROW = 50_000


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per source (``source``, ``source_size``): its number, weight and target words.

    Sources in code-point order, NULL last, take the weights in turn and share the
    words of all. A target stops at ``max_repeats`` times its source; the excess goes
    to the others by weight. That is one water level: ``level * weight``, capped. With
    the sources ordered by the level at which they are full, the level follows from
    running sums. One row per source: small, whatever the corpus.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    numbered = sizes.withColumn(
        "source_no", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).cast("long")
    ).withColumn("weight", weight)
    full = F.col("source_size") * max_repeats
    by_level = Window.orderBy(F.col("_full") / F.col("weight"), "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(onward)
    return (
        numbered.withColumn("_full", full)
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_full"), F.col("_level"))).over(everything))
        .withColumn("target", F.least(F.col("_full").cast("double"), F.col("_level") * F.col("weight")))
        .drop("_full", "_level")
    )


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0..size-1, chosen by ``key``: swap-or-not rounds,
    each of which maps the range onto itself, so no index is missed or doubled."""

    def swap(at: Column, step: Column) -> Column:
        partner = F.pmod(F.xxhash64(*key, step) % size + size - at, size)
        return F.when(F.xxhash64(*key, -step, F.greatest(at, partner)) % 2 == 0, at).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def drawn_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """One row per slot of the mix: source_no, ``block`` and output ``shard``."""
    slots = F.least(
        F.col("blocks") * F.ceil(F.col("target") / F.col("source_size")),
        F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"),
    )
    planned = sources.where("source_size > 0").withColumn("_slots", slots)
    total = planned.agg(F.sum("_slots")).first()[0] or 0
    shards = F.lit(max(1, -(-total // SHARD_BLOCKS)))
    chunks = (
        planned.where("_slots > 0")
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_slots") - 1) / SLOTS_PER_ROW))))
        # by count: what these few rows grow into is not in their size
        .repartition(max(1, total // SLOTS_PER_ROW), "source_no", "_chunk")
    )
    first = F.col("_chunk") * SLOTS_PER_ROW
    each = chunks.select(
        "source_no",
        "blocks",
        F.explode(F.sequence(first, F.least(first + SLOTS_PER_ROW, F.col("_slots")) - 1)).alias("_slot"),
    )
    turn = F.floor(F.col("_slot") / F.col("blocks"))
    return each.select(
        "source_no",
        permuted(F.col("_slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), turn).alias("block"),
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col("source_no"), F.col("_slot")), shards).alias("shard"),
    )


def mixed_spans(
    docs: DataFrame,
    order: list[str],
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> DataFrame:
    """Which words of every document the mix takes, and how often.

    ``docs`` is a stored table of ``row`` (unique), ``source``, ``size`` (words) and
    the columns of ``order``, which lay out a source the same way on each run. Returns
    its rows with ``source_size``, ``target`` and, per block that a document reaches
    into, ``from_word`` and ``to_word`` (places in the document, end excluded),
    ``times`` taken and the ``shards`` that take it. A document without words keeps
    one row with NULL places and 0 times. NULL is a source of its own.
    """
    sources = stored(
        source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words)),
        "sources",
    )
    times = drawn_blocks(sources, seed).groupBy("source_no", "block").agg(
        F.count(F.lit(1)).alias("times"), F.sort_array(F.collect_list("shard")).alias("shards")
    )
    known = sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target")
    few = F.broadcast(known) if sources.count() <= 10_000 else known
    known = docs.join(few, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = with_running_start(known, "source_no", F.col("size"), order, "_start", docs.count())
    end = F.col("_start") + F.col("size")
    cut = placed.withColumn(
        "block",
        F.explode_outer(
            F.when(
                F.col("size") > 0,
                F.sequence(F.floor(F.col("_start") / block_words), F.floor((end - 1) / block_words)),
            )
        ),
    )
    return (
        # a hint, for the slots stem from a few rows and look small enough to broadcast
        cut.join(times.hint("merge"), ["source_no", "block"], "left")
        .withColumn("from_word", F.greatest(F.col("block") * block_words - F.col("_start"), F.lit(0)))
        .withColumn("to_word", F.least((F.col("block") + 1) * block_words - F.col("_start"), F.col("size")))
        .withColumn("times", F.coalesce("times", F.lit(0)))
        .drop("_start", "block", "source_no")
    )


def words_taken(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text, source): its words, its source's words and target,
    and how many words the mix takes of it, repeats counted. NULL text has no words;
    repeated rows count and are mixed as rows of their own."""
    sized = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("text").alias("text_key"),
        ),
        "sized",
    )
    taken = F.coalesce(F.sum((F.col("to_word") - F.col("from_word")) * F.col("times")), F.lit(0))
    return (
        mixed_spans(sized, ["doc_id", "text_key", "size"])
        .groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(taken.alias("taken"))
        .drop("row")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: for each time that the mix takes a document, a row with
    the words it takes then, in order; other columns stay, ``n_chars`` follows the text.

    A document whose words are all taken keeps its text as it is. One that the mix
    does not reach gives no row, nor does one without words.
    """
    length = docs.schema["n_chars"].dataType
    docs, columns = set_aside(docs, "doc_id", "text", "source", "n_chars")
    kept = stored(
        docs.withColumn("row", F.monotonically_increasing_id()).withColumn(
            "size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        ),
        "documents",
    )
    sized = kept.select("row", "doc_id", "source", "size", F.xxhash64("text").alias("text_key"))
    span = F.struct("from_word", "to_word", "times")
    takes = (
        mixed_spans(sized, ["doc_id", "text_key", "size"])
        .where("times > 0")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("_spans"), F.max("times").alias("_most"))
        .withColumn("_time", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_most"))))
        .select("row", F.filter("_spans", lambda s: s["times"] >= F.col("_time")).alias("_spans"))
        .withColumn("_words", F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["to_word"] - s["from_word"]))
    )
    words = F.regexp_extract_all("text", F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1))
    chosen = F.rtrim(
        F.array_join(
            F.flatten(
                F.transform(
                    "_spans",
                    lambda s: F.slice("_all", (s["from_word"] + 1).cast("int"), (s["to_word"] - s["from_word"]).cast("int")),
                )
            ),
            "",
        )
    )
    whole = F.col("_words") == F.col("size")
    return (
        kept.join(takes, "row")
        .withColumn("_all", F.when(~whole, words))
        .withColumn("text", F.when(whole, F.col("text")).otherwise(chosen))
        .withColumn("n_chars", F.length("text").cast(length))
        .select(*columns)
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document of the folder."""
    return words_taken(spark.read.parquet(f"{folder}/documents.parquet"))
