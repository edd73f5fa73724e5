"""Token counts of documents, kept in a cache that is keyed by content.

A count depends only on the text and the tokenizer file, so both are digested
and joined to the counts stored earlier. Only distinct texts without a stored
count are encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.llm.common import read_table, text_slices
from keyedjobs.session import fresh_folder
from keyedjobs.storage import store

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens bigint"


def load_counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, for the content of a ``.json`` or ``.model`` tokenizer file."""
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version; none if nothing has been stored yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.where(F.col("tokenizer") == version).select("digest", "n_tokens")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row, encoding only texts that ``cache`` has no count for.

    ``tokenizer`` is the path of a tokenizer file, which only the driver
    reads; ``cache`` is a folder in shared storage that jobs append to.
    Running it again, or two jobs at once, can store a count twice, which does
    no harm: equal keys have equal counts.

    One row comes out per row, repeated rows and null ids included. A null
    text counts as empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    name, version = os.path.basename(tokenizer), hashlib.sha256(content).hexdigest()

    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    # One row stands for all copies of a text, so that texts are moved and encoded once.
    distinct = store(keyed.groupBy("digest").agg(F.min(F.struct("id")).alias("at")), "token-digests")
    missing = store(distinct.join(read_cache(spark, cache, version), "digest", "left_anti"), "token-misses")
    texts = keyed.join(
        missing.select(F.col("digest").alias("missing"), "at"),
        (F.col("digest") == F.col("missing")) & F.col("id").eqNullSafe(F.col("at.id")),
        "left_semi",
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(name, content)
        for batch in text_slices(batches, "text", 1 << 20):
            counts = pa.array(count(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], ["digest", "n_tokens"])

    counted = texts.select("digest", "text").mapInArrow(encode, "digest string, n_tokens bigint").dropDuplicates(["digest"])
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    counts = store(
        distinct.join(read_cache(spark, cache, version), "digest").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")),
        "token-counts",
    )
    return (
        keyed.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest")
        .join(counts, "digest")
        .select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        tokenizer=os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        cache=fresh_folder(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
