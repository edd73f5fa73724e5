"""Streaming jobs run over a landing folder's line tables, read back as tables.

Each function streams the line tables under ``base_dir`` through its job in
a fresh working folder below the session's checkpoint folder (output table
and streaming checkpoint), runs until the stream is caught up, and returns
the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.operators.words import tokenize

from keyedjobs.session import fresh_folder
from keyedjobs.sources.landing import clean_line, first_deliveries, join_files, read_table
from keyedjobs.streaming import incremental as I
from keyedjobs.streaming import jobs as S
from keyedjobs.streaming.batches import LINE_SCHEMA


def line_stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A file stream over a line table stored as ``<base_dir>/<table>.parquet``.

    A file stream source takes a folder or a glob; the one-name glob
    ``{<table>}.parquet`` matches the table whether it is one file or a folder
    of part files.
    """
    return spark.readStream.schema(LINE_SCHEMA).parquet(f"{base_dir.rstrip('/')}/{{{table}}}.parquet")


def streaming_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_folder(spark, "streaming-word-count")
    S.run_word_count(line_stream(spark, base_dir, "text_lines"), read_table(spark, base_dir, "source_files"),
                     f"{work}/table", f"{work}/checkpoint")
    return S.read_word_count(spark, f"{work}/table")


def windowed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_folder(spark, "windowed-word-count")
    S.run_windowed_word_count(line_stream(spark, base_dir, "text_lines"), read_table(spark, base_dir, "source_files"),
                              f"{work}/table", f"{work}/checkpoint")
    return S.read_windowed_word_count(spark, f"{work}/table")


def streaming_reverse_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_folder(spark, "streaming-reverse-citations")
    S.run_reverse_citations(line_stream(spark, base_dir, "citation_lines"), read_table(spark, base_dir, "source_files"),
                            f"{work}/table", f"{work}/checkpoint")
    return S.read_reverse_citations(spark, f"{work}/table")


def streaming_citation_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_folder(spark, "streaming-citation-dedup")
    S.run_citation_dedup(line_stream(spark, base_dir, "citation_lines"), read_table(spark, base_dir, "source_files"),
                         f"{work}/table", f"{work}/checkpoint")
    return S.read_citation_dedup(spark, f"{work}/table")


def streaming_amount_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_folder(spark, "streaming-amount-enrichment")
    S.run_amount_enrichment(
        line_stream(spark, base_dir, "amount_lines"), line_stream(spark, base_dir, "profile_lines"),
        read_table(spark, base_dir, "source_files"), f"{work}/table", f"{work}/checkpoint",
    )
    return S.read_amount_enrichment(spark, f"{work}/table")


def streaming_overdraft_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_folder(spark, "streaming-overdraft-alerts")
    S.run_overdraft_alerts(line_stream(spark, base_dir, "amount_lines"), read_table(spark, base_dir, "source_files"),
                           f"{work}/table", f"{work}/checkpoint")
    return S.read_overdraft_alerts(spark, f"{work}/table")


def manifest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivery manifest (source_files) read as a stream of newly recorded deliveries."""
    return spark.readStream.schema(I.MANIFEST_SCHEMA).parquet(f"{base_dir.rstrip('/')}/{{source_files}}.parquet")


def incremental_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_folder(spark, "incremental-word-count")
    merge = I.word_count_merge(spark, read_table(spark, base_dir, "text_lines"), f"{work}/state")
    I.run_incremental(manifest_stream(spark, base_dir), f"{work}/checkpoint", merge)
    return I.read_word_counts(spark, f"{work}/state")


def incremental_reverse_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_folder(spark, "incremental-reverse-citations")
    merge = I.reverse_citations_merge(spark, read_table(spark, base_dir, "citation_lines"), f"{work}/state")
    I.run_incremental(manifest_stream(spark, base_dir), f"{work}/checkpoint", merge)
    return I.read_reverse_citations(spark, f"{work}/state")


def incremental_profile_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_folder(spark, "incremental-profile-merge")
    merge = I.profile_merge(spark, read_table(spark, base_dir, "profile_lines"), f"{work}/state")
    I.run_incremental(manifest_stream(spark, base_dir), f"{work}/checkpoint", merge)
    return I.read_profiles(spark, f"{work}/state")


def late_word_impact(spark: SparkSession, base_dir: str, allowed_delay_hours: int = 6) -> DataFrame:
    """(word, n_late, n_total, late_share): occurrences the windowed count drops as late.

    Uses the stream's view of the corpus (each visible path at its earliest
    delivery). A file is late when it arrives more than ``allowed_delay_hours``
    after the end of the UTC hour holding its write time, as in the windowed
    word count. n_total counts every occurrence, late or not.
    """
    files = first_deliveries(read_table(spark, base_dir, "source_files"), "text")
    _, end = S.hour_window("modified_at")
    late = F.col("modified_at").isNotNull() & (
        F.col("arrived_at") > end + F.expr(f"INTERVAL {allowed_delay_hours} HOURS")
    )
    flagged = files.select("file_id", late.alias("late"))
    lines = read_table(spark, base_dir, "text_lines").where(F.col("line").isNotNull())
    rows = join_files(lines, flagged).withColumn("line", clean_line())
    counts = tokenize(rows, keep=("late",), positions=False).groupBy("word").agg(
        F.count_if("late").alias("n_late"), F.count(F.lit(1)).alias("n_total")
    )
    return counts.where(F.col("n_late") > 0).withColumn("late_share", F.col("n_late") / F.col("n_total"))
