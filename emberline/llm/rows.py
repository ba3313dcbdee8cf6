"""Helpers shared by the corpus operators: row numbers, prefix sums and groups
that are split so that no key is ever handled by one task alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.session import new_work_dir

#: Rows of one key that a window handles together, once a table is large.
ROWS_PER_BUCKET = 20_000
MIN_BUCKETS = 64


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: computed once, kept
    when an executor is lost, and stable for row numbers drawn in it."""
    path = f"{new_work_dir(df.sparkSession, 'llm')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def set_aside(docs: DataFrame, *own: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with every column but ``own`` under a name that no operator uses, and the
    columns that bring back the names and their order."""
    names = {c: f"_input_{i}" for i, c in enumerate(docs.columns) if c not in own}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def bucket_count(rows: int) -> int:
    return max(MIN_BUCKETS, rows // ROWS_PER_BUCKET)


def with_running_start(
    df: DataFrame, group: str, value: Column, order: list[str], start: str, rows: int
) -> DataFrame:
    """Add ``start``: the sum of ``value`` over the rows that come before in the group.

    Each group is dealt by a hash of its order columns into buckets with a bounded
    share of the rows; buckets are summed in parallel and then offset, so a group
    holding a third of the table does not land in one task. The order within a
    group is by bucket, then by ``order``: the same on every run.
    ``df`` should be a stored table, for it is read twice; ``group`` holds no NULL.
    """
    dealt = df.withColumn("_value", value.cast("long")).withColumn(
        "_bucket", F.pmod(F.xxhash64(*order), F.lit(bucket_count(rows))).cast("int")
    )
    totals = dealt.groupBy(group, "_bucket").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base")
    )
    within = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("_inner", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(bases, [group, "_bucket"])
        .withColumn(start, F.col("_base") + F.col("_inner"))
        .drop("_value", "_bucket", "_inner", "_base")
    )


def content_key(*columns: str) -> Column:
    """Two 64-bit hashes of the columns: equal for equal content, and for a corpus of
    any real size for nothing else."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("second"), *columns).alias("b"))


def dealt_into_cells(members: DataFrame, group: str, row: str, limit: int) -> DataFrame:
    """Split the pairs of each group into cells of at most about twice ``limit`` rows.

    Groups beyond ``limit`` are dealt into chunks, and each pair of chunks is a cell
    (``_low``, ``_high``): a chunk with itself or with another. Every pair of a group
    meets in one cell, whatever its size, and no task holds a whole large group.
    """
    large = (
        members.groupBy(group)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > limit)
        .select(group, F.ceil(F.col("_rows") / limit).cast("int").alias("_chunks"))
    )
    chunks = F.coalesce("_chunks", F.lit(1))
    return (
        members.join(large, group, "left")
        .withColumn("_chunk", F.pmod(F.xxhash64(row), chunks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumn("_low", F.least("_chunk", "_other"))
        .withColumn("_high", F.greatest("_chunk", "_other"))
        .drop("_chunks", "_other")
    )


def with_class_ids(rows: DataFrame, id_column: str, class_column: str, keep_row: bool = False) -> DataFrame:
    """Name each ``component`` by the smallest id in it.

    ``rows`` has ``row``, an id, ``links`` and ``component``, the last two NULL for rows
    that take no part: those are classes of their own. ``kept`` is true for one row of a
    class, the first with that id. Returns id, n_links, the class and kept, after ``row``
    if asked for.
    """
    known = stored(rows, "components")
    first = known.groupBy("component").agg(
        F.min(id_column).alias("_id"), F.min(F.struct(F.col(id_column).isNull(), F.col(id_column), F.col("row")))["row"].alias("_row")
    )
    alone = F.col("component").isNull()
    return known.join(first, "component", "left").select(
        *(["row"] if keep_row else []),
        id_column,
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.when(alone, F.col(id_column)).otherwise(F.col("_id")).alias(class_column),
        (alone | (F.col("row") == F.col("_row"))).alias("kept"),
    )
