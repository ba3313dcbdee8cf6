"""Removal of lines that repeat an earlier line, exactly or but for a few edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.rows import content_key, set_aside, stored

MAX_EDITS = 2
#: Shorter lines are compared exactly: two edits would turn one into any other.
MIN_CHARS = 24
#: Lines in a segment above which its lines are compared where they meet, not as pairs: what
#: is written as pairs stays a small multiple of the lines.
CROWDED = 5
#: Lines of a crowded segment that one task compares with those that search in it.
LINES_PER_CELL = 5_000
LETTER_GROUPS = 32
#: Line numbers sent to every task at most; beyond it they are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def segment(length: Column, number: Column, edits: int) -> tuple[Column, Column]:
    """Begin (from 1) and length of a segment (from 0) of a line cut into edits + 1."""
    parts = edits + 1
    short = F.floor(length / parts)
    own = short + F.when(length % parts > parts - 1 - number, 1).otherwise(0)
    before = short * number + F.greatest(length % parts - (parts - number), F.lit(0))
    return (before + 1).cast("int"), own.cast("int")


def hashed(lines: DataFrame, places: list[tuple[int, int, int]], edits: int) -> DataFrame:
    """``line_no``, ``chars`` and the hash of a ``segment``: a row for each place of every line.

    A place says how many characters ``shorter`` the line is that gets cut, the ``number`` of the
    segment and its ``shift``. Places become rows before they are hashed: one expression for all
    of them is too long for Java to compile, and takes over twice the time. Where every
    character is one byte, segments are cut by bytes, which need no counting.
    """
    names = ("shorter", "number", "shift")
    at = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(names, place)]) for place in places])
    chars = F.length("line")
    rows = lines.select(
        "line_no",
        "line",
        F.col("line").cast("binary").alias("bytes"),
        (F.octet_length("line") == chars).alias("plain"),
        chars.alias("chars"),
        F.explode(at).alias("at"),
    )
    length = F.col("chars") - F.col("at.shorter")
    begin, size = segment(length, F.col("at.number"), edits)
    begin = begin + F.col("at.shift")
    part = F.when(F.col("plain"), F.substring("bytes", begin, size)).otherwise(F.substring("line", begin, size).cast("binary"))
    return rows.select("line_no", "chars", F.xxhash64(length, "at.number", part).alias("segment"))


def segments(lines: DataFrame, edits: int) -> DataFrame:
    """Hashes under which lines are indexed: their length, and each segment with its number."""
    return hashed(lines, [(0, number, 0) for number in range(edits + 1)], edits)


def probes(lines: DataFrame, edits: int) -> DataFrame:
    """Hashes under which a line finds all lines, as long as it or shorter, within ``edits``.

    Of edits + 1 segments one is left whole. It stands at most as far from its place as
    the edits before it can move it, and as the edits after it can make up for.
    """
    places = []
    for shorter in range(edits + 1):
        for number in range(edits + 1):
            low, high = max(-number, shorter - (edits - number)), min(number, shorter + (edits - number))
            places += [(shorter, number, shift) for shift in range(low, high + 1)]
    return hashed(lines, places, edits)


def letter_counts(line: str) -> Column:
    """How many characters of a line fall into each group of character codes."""
    letters = F.split(F.col(line), "")
    return F.transform(
        F.sequence(F.lit(0), F.lit(LETTER_GROUPS - 1)),
        lambda group: F.size(F.filter(letters, lambda letter: F.ascii(letter) % LETTER_GROUPS == group)),
    )


def later_in_crowded(lines: DataFrame, crowded: DataFrame, edits: int) -> DataFrame:
    """``line_no`` of the lines that share a crowded segment with an earlier one within ``edits``.

    Boilerplate with other words filled in shares long segments, and so do many copies that
    differ by a character. Neither is written out as pairs: a line leaves a join at most once
    for each segment, as soon as one earlier line is found. Letter counts, of which an edit
    moves two at most, refute nearly all others before the edit distance is computed.
    Segments are dealt into cells.
    """
    index = segments(lines, edits).drop("chars").join(crowded, "segment")
    search = probes(lines, edits).drop("chars").join(crowded, "segment")
    index = stored(index.withColumn("cell", F.pmod(F.xxhash64("line_no"), "cells")).drop("cells"), "crowded")
    search = stored(search.withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))).drop("cells"), "search")
    members = index.select("line_no").union(search.select("line_no")).distinct()
    texts = stored(
        lines.join(members, "line_no", "left_semi").select("line_no", "first", "line", letter_counts("line").alias("letters")),
        "texts",
    )
    own = {name: f"_{name}" for name in ("line_no", "first", "line", "letters")}
    moved = sum((F.abs(F.col("letters")[group] - F.col("_letters")[group]) for group in range(LETTER_GROUPS)), F.lit(0))
    earlier = F.col("_first") < F.col("first")
    longer = F.length("line") < F.length("_line")

    def later(rows: DataFrame, others: DataFrame, candidate: Column) -> DataFrame:
        """The ``rows`` that have an earlier similar line among the ``others``."""
        close = F.when(candidate & (moved <= 2 * edits), F.levenshtein("line", "_line", edits) >= 0)
        here, there = rows.join(texts, "line_no"), others.join(texts, "line_no").withColumnsRenamed(own)
        there = there.withColumnsRenamed({"segment": "_segment", "cell": "_cell"})
        same = (F.col("segment") == F.col("_segment")) & (F.col("cell") == F.col("_cell"))
        return here.hint("merge").join(there, same & close, "left_semi").select("line_no")

    # a line finds those as long as it or shorter; an earlier one that is longer finds it
    return later(search, index, earlier).union(later(index, search, earlier & longer))


def text_lines(docs: DataFrame) -> DataFrame:
    """The lines of every text that are not blank, with their place and content hashes."""
    return (
        docs.select("doc", "text_key", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .where(F.trim("line") != "")
        .withColumn("key", content_key("line"))
        .select("doc", "text_key", "place", "line", F.col("key.a").alias("key_a"), F.col("key.b").alias("key_b"))
    )


def later_lines(lines: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``line_no`` of the lines that differ from an earlier one by at most ``edits``.

    ``lines`` is a stored table of different lines with their ``line_no`` and ``first`` place.
    Lines are found by common segments and then compared in a band around the diagonal.
    """
    long = lines.where(F.length("line") >= min_chars)
    index = segments(long, edits)
    search = probes(long, edits).withColumnsRenamed({"line_no": "other", "chars": "_chars"})
    crowded = stored(
        index.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > CROWDED)
        .select("segment", F.ceil(F.col("rows") / LINES_PER_CELL).alias("cells")),
        "segments",
    )
    pairs = stored(
        index.join(crowded, "segment", "left_anti")
        .hint("merge")
        .join(search, "segment")
        .where("line_no < other or chars < _chars")  # lines of one length find each other
        .select(F.least("line_no", "other").alias("low"), F.greatest("line_no", "other").alias("high"))
        .distinct(),
        "pairs",
    )
    numbers = stored(pairs.select(F.explode(F.array("low", "high")).alias("line_no")).distinct(), "numbers")
    few = F.broadcast(numbers) if numbers.count() <= BROADCAST_ROWS else numbers
    texts = stored(lines.select("line_no", "first", "line").join(few, "line_no"), "texts")
    return (
        pairs.join(texts.toDF("low", "_first", "_low"), "low")
        .join(texts.toDF("high", "first", "_high"), "high")
        .where(F.levenshtein("_low", "_high", edits) >= 0)
        .select(F.when(F.col("_first") < F.col("first"), F.col("high")).otherwise(F.col("low")).alias("line_no"))
        .union(later_in_crowded(long, crowded, edits))
        .distinct()
    )


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Which lines of every text repeat one that comes earlier.

    ``docs`` has ``doc`` (a whole number that orders the documents), ``text_key`` and
    ``text``. A line is repeated if the same line, or one of at least ``min_chars``
    characters within ``edits`` changed, added or missing characters, first comes in a
    smaller ``doc`` or further up in the same. Blank lines are left alone. Returns doc,
    text_key and ``repeated`` (places of lines, from 0, in order) for the texts that have any.
    """
    lines = text_lines(docs)
    different = stored(
        lines.groupBy("key_a", "key_b")
        .agg(F.min(F.struct("doc", "text_key", "place")).alias("first"), F.first("line").alias("line"), F.count(F.lit(1)).alias("uses"))
        .withColumn("line_no", F.monotonically_increasing_id()),
        "lines",
    )
    later = later_lines(different, edits, min_chars).withColumn("later", F.lit(True))
    known = (
        different.drop("line")
        .join(later, "line_no", "left")
        .where("uses > 1 or later")
        .select("key_a", "key_b", "first", F.coalesce("later", F.lit(False)).alias("later"))
    )
    return (
        lines.drop("line")
        .join(known, ["key_a", "key_b"])
        .where(F.col("later") | (F.struct("doc", "text_key", "place") != F.col("first")))
        .groupBy("doc", "text_key")
        .agg(F.sort_array(F.collect_set("place")).alias("repeated"))
    )


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Add ``doc`` and ``text_key``, which order documents and tell them apart. Documents
    without an id come last."""
    last = F.lit((1 << 63) - 1)
    return docs.withColumn("doc", F.coalesce(F.col("doc_id").cast("long"), last)).withColumn("text_key", F.xxhash64("text"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Take the repeated lines out of every text; ``n_chars`` follows the text.

    All columns stay. A text that loses every line but blank ones is dropped: what it
    said stands elsewhere. NULL and empty texts stay as they are. Rows with the same id
    and text lose the same lines.
    """
    length = docs.schema["n_chars"].dataType
    docs, columns = set_aside(docs, "doc_id", "text", "n_chars")
    keyed = keyed_documents(docs)
    found = repeated_lines(keyed.select("doc", "text_key", "text"))
    lines = F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains("repeated", place))
    return (
        keyed.join(found, ["doc", "text_key"], "left")
        .withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n")))
        .where(F.col("repeated").isNull() | (F.trim(F.translate("text", "\n", "")) != ""))
        .withColumn("n_chars", F.when(F.col("repeated").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(length))
        .select(*columns)
    )


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its lines and the places of those that repeat earlier ones."""
    docs = keyed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    places = F.coalesce("repeated", F.array().cast("array<int>"))
    return (
        docs.select("doc_id", "doc", "text_key", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
        .join(repeated_lines(docs.select("doc", "text_key", "text")), ["doc", "text_key"], "left")
        .select("doc_id", "n_lines", F.size(places).alias("n_repeated"), places.alias("repeated"))
    )
