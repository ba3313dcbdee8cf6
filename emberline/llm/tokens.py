"""Token counts of every document, with each different text encoded once, ever.

Corpora repeat themselves, within a crawl and from one crawl to the next, and encoding
is the dearest thing done to a text. So counts are kept in a cache that outlives the
job: a table of text digests and counts for each version of each tokenizer.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.rows import stored
from emberline.session import new_work_dir, path_exists

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 1024
COUNTS = "digest binary, n_tokens long"
#: Digests sent to every task at most; beyond it they are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

#: How a byte-level BPE vocabulary splits text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_encoder(tokenizer: str) -> Callable[[str], list[int]]:
    """Text to token ids, without begin, end or other added tokens.

    ``tokenizer`` is a ``.model`` file of sentencepiece or a ``.json`` file of tokenizers,
    whose special strings are special within a text too. A rank file (``.tiktoken``)
    beside a ``.json`` file states the same vocabulary: it gives the same ids in a fifth
    of the time, except for texts that its encoder gives up on, such as a million spaces.
    """
    if tokenizer.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=tokenizer).encode

    import tokenizers

    exact = tokenizers.Tokenizer.from_file(tokenizer)
    exact.no_padding()
    exact.no_truncation()

    def encode(text: str) -> list[int]:
        return exact.encode(text, add_special_tokens=False).ids

    ranks = tokenizer.removesuffix(".json") + ".tiktoken"
    if not os.path.exists(ranks):
        return encode

    import tiktoken

    with open(ranks, "rb") as file:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    special = {t.content: i for i, t in exact.get_added_tokens_decoder().items() if t.special}
    fast = tiktoken.Encoding(
        os.path.basename(ranks), pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=special
    )

    def encode_fast(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except (KeyboardInterrupt, SystemExit):
            raise
        except BaseException:  # a text that overflows its pattern matcher makes it panic
            return encode(text)

    return encode_fast


def tokenizer_version(tokenizer: str) -> str:
    """Digest of the tokenizer's file and of its library's version: counts of one version
    are never taken for another's."""
    if tokenizer.endswith(".model"):
        import sentencepiece as library
    else:
        import tokenizers as library
    with open(tokenizer, "rb") as file:
        own = hashlib.sha256(file.read())
    own.update(f"{library.__name__} {library.__version__}".encode())
    return own.hexdigest()


def encoded_counts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of every row of ``texts`` (``digest``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            tokens = [len(encode(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(tokens, pa.int64())], names=["digest", "n_tokens"]
            )

    return texts.select("digest", "text").mapInArrow(count, COUNTS)


def token_counts(docs: DataFrame, tokenizer: str, cache: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Count the tokens of every text of ``docs`` (doc_id, text), whole.

    Texts are the same when their bytes are; NULL is normalised to the empty text. Digests
    that the cache at ``cache`` holds for this tokenizer are looked up. Of the others each is
    encoded once, however many documents share it, and appended to the cache. A job that
    fails leaves the cache as it was or with more right counts, and two jobs that append
    the same digest do no harm.

    Returns doc_id, ``n_bytes`` (of UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``max_tokens``), one row for each row of ``docs``: repeated rows and NULL ids stay.
    Other columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"), "doc_id")
    sizes = stored(
        texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "sizes"
    )
    path = f"{cache.rstrip('/')}/{tokenizer_version(tokenizer)}"
    kept = spark.read.schema(COUNTS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], COUNTS)
    # a digest that two jobs appended is in the cache twice
    kept = kept.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    found = stored(sizes.select("digest").distinct().join(kept, "digest", "left"), "found")

    missing = found.where("n_tokens is null").select("digest")
    few = missing.count() <= BROADCAST_ROWS
    if few:
        texts = texts.join(F.broadcast(missing), "digest", "left_semi")
    # copies are dropped before texts are shuffled
    once = texts.groupBy("digest").agg(F.first("text").alias("text"))
    if not few:
        once = once.join(missing, "digest", "left_semi")
    new = stored(encoded_counts(once, tokenizer), "new")
    new.write.mode("append").parquet(path)

    counts = stored(found.where("n_tokens is not null").unionByName(new), "counts")
    return sizes.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of the folder.

    This run keeps a cache of its own, so it encodes every different text once. A job that
    counts one crawl after the other passes ``token_counts`` a folder that lasts.
    """
    return token_counts(
        spark.read.parquet(f"{folder}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
        new_work_dir(spark, "token-counts"),
    )
