"""Clean a corpus of documents for training a language model.

Each stage takes the documents that the one before it kept. Between stages
they are written to shared storage, so a lost executor or a restart costs at
most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.llm.decontaminate import find_leaks
from keyedjobs.llm.pieces import encode_pieces
from keyedjobs.llm.quality_votes import keep_good
from keyedjobs.llm.repeated_lines import delete_repeated_lines
from keyedjobs.llm.simhash import near_duplicates
from keyedjobs.storage import store


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules judge good."""
    return keep_good(docs)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier; those of which nothing is left go."""
    cleaned = delete_repeated_lines(docs)
    return (
        cleaned.where((F.col("deleted_lines") == 0) | (F.trim("text", F.lit(" \t\n\x0b\f\r")) != ""))
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .select(docs.columns)
    )


def numbered(docs: DataFrame) -> DataFrame:
    """(doc, row): every row of ``docs`` with a number of its own, as ids may be null or repeated."""
    return store(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, a null id being smallest."""
    rows = numbered(docs)
    texts = rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text")
    others = store(near_duplicates(texts).where("doc_id <> component_id").select("doc_id.row"), "near-duplicates")
    return rows.join(others, "row", "left_anti").select("doc.*")


def reject_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = numbered(docs)
    texts = rows.select(F.col("row").alias("doc_id"), "doc.text")
    found = find_leaks(texts, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = store(found.select(F.col("doc_id").alias("row")).distinct(), "leaks")
    return rows.join(leaks, "row", "left_anti").select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the ids of their pieces."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", reject_poor_texts),
    ("line dedup", delete_repeated_passages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", reject_benchmark_passages),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
