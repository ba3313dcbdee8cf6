"""From raw documents to packed training sequences.

Each stage reads the documents that the one before it kept and returns those it keeps,
with the same columns; the last returns where their tokens go. ``run`` writes every
stage's result to the shared work folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import lines, mixing, packing, quality, similarity
from emberline.llm.rows import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject. Those without text go too,
    if the classifier finds them no better than junk."""
    scored = quality.quality_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.where(F.col("quality_score") >= quality.KEEP_FROM).select(*docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    return lines.without_repeated_lines(docs)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of similar ones."""
    return similarity.one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where the tokens of each document go in sequences of 1,024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("n-gram Jaccard join", different_documents),
    ("source mixing", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, folder), f"stage-{number}")
    return docs
