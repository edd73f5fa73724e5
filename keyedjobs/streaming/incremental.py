"""Incremental jobs driven by the delivery manifest.

The manifest (source_files) is read as a stream: each run picks up the
deliveries recorded since the last committed run, in micro-batches, and the
streaming checkpoint records which deliveries were processed. Every
micro-batch adds the changes that its deliveries make to the job's tables (see
``MergedTable``), so a small delivery costs little, however large the tables are.
A micro-batch replayed after a stop reads the same earlier batches and writes the
same changes, so stopping and restarting at any moment neither loses nor
double-counts a delivery.

Per dataset the job keeps ``applied``: the delivery currently in force for
each visible path. A new delivery of a path replaces the old one: its
contribution is subtracted and the new one's added, so the tables always
describe the live files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.operators import graph as G
from keyedjobs.operators.ingest import parse_profiles
from keyedjobs.operators.words import tokenize
from keyedjobs.sources.landing import HEADERS, clean_line, is_hidden, join_files
from keyedjobs.storage import store
from keyedjobs.streaming.batches import MergedTable, run_available

APPLIED_SCHEMA = "path string, file_id bigint, arrived_at timestamp"
MANIFEST_SCHEMA = (
    "file_id bigint, dataset string, path string, size_bytes bigint, "
    "modified_at timestamp, arrived_at timestamp"
)

# Edges that a task counts at a time, which bounds its memory.
EDGES_PER_TASK = 500_000


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The delivery in force for each path: the latest to arrive, of these the greatest file_id."""
    latest = F.max(F.struct("arrived_at", "file_id")).alias("latest")
    return deliveries.groupBy("path").agg(latest).select("path", "latest.file_id", "latest.arrived_at")


def applied_deliveries(spark: SparkSession, state: str) -> MergedTable:
    return MergedTable(spark, f"{state}/applied_changes", APPLIED_SCHEMA, latest_deliveries)


def _changes(spark: SparkSession, state: str, deliveries: DataFrame, dataset: str, batch_id: int):
    """Deliveries that come into force, and the file_ids whose lines leave (-1) or enter (+1)."""
    new = latest_deliveries(deliveries.where((F.col("dataset") == dataset) & ~is_hidden("path")).select("path", "file_id", "arrived_at"))
    earlier = applied_deliveries(spark, state).changes_before(batch_id).join(new.select("path"), "path", "left_semi")
    old = latest_deliveries(earlier).select("path", F.struct("arrived_at", "file_id").alias("old"))
    moved = new.join(old, "path", "left").where(F.col("old").isNull() | (F.struct("arrived_at", "file_id") > F.col("old")))
    signs = moved.select("file_id", F.lit(1).alias("sign")).unionByName(
        moved.where(F.col("old").isNotNull()).select("old.file_id", F.lit(-1).alias("sign"))
    )
    return moved.select("path", "file_id", "arrived_at"), signs


def summed(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merge changes of counts: the sum of n for each key, without keys that it leaves at zero."""
    return lambda changes: changes.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def _signed_lines(lines: DataFrame, signs: DataFrame, dedupe: bool = False) -> DataFrame:
    rows = lines.where(F.col("line").isNotNull())
    rows = join_files(rows, signs).withColumn("line", clean_line())
    return rows.dropDuplicates(["line_id"]) if dedupe else rows


def run_incremental(
    manifest: DataFrame, checkpoint: str, merge: Callable[[DataFrame, int], None]
) -> None:
    """Feed each micro-batch of newly recorded deliveries, in arrival order, to ``merge``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        merge(batch.persist(), batch_id)
        batch.unpersist()

    run_available(manifest.writeStream.foreachBatch(each), checkpoint)


# -------------------------------------------------------------- word counts


def word_counts(spark: SparkSession, state: str) -> MergedTable:
    return MergedTable(spark, f"{state}/count_changes", "word string, n bigint", summed("word"))


def word_count_merge(spark: SparkSession, lines: DataFrame, state: str) -> Callable[[DataFrame, int], None]:
    """Merge step keeping the word counts in ``state`` equal to those of the live text files."""

    def merge(deliveries: DataFrame, batch_id: int) -> None:
        applied, signs = _changes(spark, state, deliveries, "text", batch_id)
        words = tokenize(_signed_lines(lines, signs), keep=("sign",), positions=False)
        word_counts(spark, state).add(words.groupBy("word").agg(F.sum("sign").alias("n")), batch_id)
        applied_deliveries(spark, state).add(applied, batch_id)

    return merge


def read_word_counts(spark: SparkSession, state: str) -> DataFrame:
    return word_counts(spark, state).current()


# -------------------------------------------------------- reverse citations

def citation_pairs(spark: SparkSession, state: str) -> MergedTable:
    return MergedTable(spark, f"{state}/pair_changes", "cited string, citing string, n bigint", summed("cited", "citing"))


def reverse_citations_merge(spark: SparkSession, lines: DataFrame, state: str) -> Callable[[DataFrame, int], None]:
    """Merge step keeping (cited, citing, n) in ``state``: edge lines per text pair.

    Counting pairs lets a replaced file's edges be subtracted exactly, and a new
    citation of a patent that many cite adds a row instead of writing a long list
    again; the adjacency lists are put together when read.
    """

    def merge(deliveries: DataFrame, batch_id: int) -> None:
        applied, signs = _changes(spark, state, deliveries, "citations", batch_id)
        signed = _signed_lines(lines, signs, dedupe=True)
        edges = store(G.text_edges(signed, HEADERS["citations"], keep=("sign",)), "edge-changes")
        dealt = edges.repartition(edges.count() // EDGES_PER_TASK + 1, "cited", "citing")
        citation_pairs(spark, state).add(dealt.select("cited", "citing", F.col("sign").cast("bigint").alias("n")), batch_id)
        applied_deliveries(spark, state).add(applied, batch_id)

    return merge


def read_reverse_citations(spark: SparkSession, state: str) -> DataFrame:
    pairs = citation_pairs(spark, state).current()
    return pairs.groupBy("cited").agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("citing", F.col("n").cast("int"))))).alias("citing_ids")
    )


# ----------------------------------------------------------------- profiles

PROFILE_SCHEMA = "account_id bigint, city string, occupation string, updated_at timestamp, line_id bigint"


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One row for each account: that of the latest-arriving file, then the greatest line_id."""
    pick = F.max_by(F.struct("city", "occupation", "updated_at", "line_id"), F.struct("updated_at", "line_id"))
    return profiles.groupBy("account_id").agg(pick.alias("p")).select("account_id", "p.city", "p.occupation", "p.updated_at", "p.line_id")


def current_profiles(spark: SparkSession, state: str) -> MergedTable:
    return MergedTable(spark, f"{state}/profile_changes", PROFILE_SCHEMA, latest_profiles)


def profile_merge(spark: SparkSession, lines: DataFrame, state: str) -> Callable[[DataFrame, int], None]:
    """Merge step upserting valid profile rows into the table in ``state`` keyed by account.

    Applying a delivery twice cannot change the table.
    """

    def merge(deliveries: DataFrame, batch_id: int) -> None:
        files = deliveries.where((F.col("dataset") == "profiles") & ~is_hidden("path")).select("file_id", "arrived_at")
        rows = join_files(lines.where(F.col("line").isNotNull()), files).withColumn("line", clean_line())
        valid, _ = parse_profiles(rows, HEADERS["profiles"], keep=("arrived_at",))
        incoming = valid.select("account_id", "city", "occupation", F.col("arrived_at").alias("updated_at"), "line_id")
        current_profiles(spark, state).add(incoming, batch_id)

    return merge


def read_profiles(spark: SparkSession, state: str) -> DataFrame:
    return current_profiles(spark, state).current()
