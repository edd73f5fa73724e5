"""Streaming jobs over line files arriving in a landing area.

Each job takes a streaming DataFrame of line rows (line_id, file_id, line_no,
line) and the static delivery manifest. A stream sees each visible path once,
at its earliest delivery; later copies of a path have identical lines and are
ignored, hidden files never count. Jobs run with an available-now trigger:
each run processes what has arrived since the last run and stops, and a
restart resumes from the checkpoint without losing or repeating a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.operators import graph as G
from keyedjobs.operators.ingest import parse_amounts, parse_profiles
from keyedjobs.operators.running import running_totals
from keyedjobs.operators.words import tokenize
from keyedjobs.sources.landing import HEADERS, clean_line, first_deliveries, join_files
from keyedjobs.streaming.batches import (
    MergedTable,
    attempt_writer,
    latest_per_key,
    read_batches,
    run_available,
    write_attempt,
)

HOUR_MICROS = 3600 * 1_000_000
# Lines whose words a task counts at a time, and counts that it adds up, which bounds its memory.
LINES_PER_TASK = 200_000
COUNTS_PER_TASK = 500_000


def delivered_rows(
    lines: DataFrame,
    files: DataFrame,
    dataset: str,
    with_files: tuple[str, ...] = ("arrived_at",),
    clean: bool = True,
) -> DataFrame:
    """Stream rows of the first delivery of each visible path of ``dataset``."""
    firsts = first_deliveries(files, dataset).select("file_id", *with_files)
    rows = join_files(lines.where(F.col("line").isNotNull()), firsts)
    return rows.withColumn("line", clean_line()) if clean else rows


# --------------------------------------------------------------- word counts


def run_word_count(lines: DataFrame, files: DataFrame, out: str, checkpoint: str) -> None:
    """Running word counts; each micro-batch upserts the words it changed into ``out``."""
    counts = tokenize(delivered_rows(lines, files, "text"), keep=(), positions=False).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(attempt_writer(out)), checkpoint)


def read_word_count(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out, "word string, n bigint"), ["word"])


def hour_window(ts: str) -> tuple:
    """Start and end of the UTC hour holding ``ts``."""
    start = F.timestamp_micros(F.floor(F.unix_micros(ts) / HOUR_MICROS) * HOUR_MICROS)
    return start, start + F.expr("INTERVAL 1 HOUR")


def run_windowed_word_count(
    lines: DataFrame, files: DataFrame, out: str, checkpoint: str, allowed_delay_hours: int = 6
) -> None:
    """Word counts per UTC hour of file write time; files arriving too late are dropped.

    A file is on time when it arrives at most ``allowed_delay_hours`` after the
    end of its window. That is known when the file arrives, so every
    micro-batch aggregates its own on-time rows and appends the partial counts
    (``out/counts``), and lists the late files it dropped (``out/late``). No
    state is kept between batches.
    """
    rows = delivered_rows(lines, files, "text", ("modified_at", "arrived_at")).where(F.col("modified_at").isNotNull())
    start, end = hour_window("modified_at")
    rows = rows.withColumn("window_start", start).withColumn("window_end", end).withColumn(
        "on_time", F.col("arrived_at") <= F.col("window_end") + F.expr(f"INTERVAL {allowed_delay_hours} HOURS")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        late = batch.where(~F.col("on_time")).select("file_id", "window_start", "arrived_at").distinct()
        write_attempt(late, f"{out}/late", batch_id)
        on_time = batch.where(F.col("on_time")).repartition(batch.count() // LINES_PER_TASK + 1, "line_id")
        counts = (
            tokenize(on_time, keep=("window_start", "window_end"), positions=False)
            .groupBy("window_start", "window_end", "word")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        write_attempt(counts, f"{out}/counts", batch_id)
        batch.unpersist()

    run_available(rows.writeStream.foreachBatch(write), checkpoint)


def read_windowed_word_count(spark: SparkSession, out: str) -> DataFrame:
    parts = read_batches(spark, f"{out}/counts", "window_start timestamp, window_end timestamp, word string, n bigint")
    keys = ["window_start", "window_end", "word"]
    return parts.repartition(parts.count() // COUNTS_PER_TASK + 1, *keys).groupBy(*keys).agg(F.sum("n").alias("n"))


def read_late_files(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/late", "file_id bigint, window_start timestamp, arrived_at timestamp").drop("batch_id")


# ---------------------------------------------------------------- citations


def unseen_rows(batch: DataFrame, written: DataFrame, batch_id: int) -> DataFrame:
    """Each line_id of a micro-batch once, without those that earlier batches have written.

    A line is replayed with its file, so rows of other files are not looked
    at. What a failed attempt at the same batch wrote does not count.
    """
    earlier = written.where(F.col("batch_id") < batch_id).select("file_id", "line_id")
    return batch.dropDuplicates(["line_id"]).join(earlier, ["file_id", "line_id"], "left_anti")


EDGE_LOG = "line_id bigint, file_id bigint, citing string, cited string"


def run_reverse_citations(lines: DataFrame, files: DataFrame, out: str, checkpoint: str) -> None:
    """Log each streamed citation edge exactly once; ``read_reverse_citations`` builds the lists.

    No list is kept between batches, so a patent that many others cite costs
    a batch no more than its new edges, and files may arrive in any order.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = unseen_rows(batch, read_batches(batch.sparkSession, out, EDGE_LOG), batch_id)
        edges = G.text_edges(new, HEADERS["citations"], keep=("line_id", "file_id"))
        write_attempt(edges.select("line_id", "file_id", "citing", "cited"), out, batch_id)

    run_available(delivered_rows(lines, files, "citations").writeStream.foreachBatch(write), checkpoint)


def read_reverse_citations(spark: SparkSession, out: str) -> DataFrame:
    edges = read_batches(spark, out, EDGE_LOG)
    return edges.groupBy("cited").agg(F.sort_array(F.collect_list("citing")).alias("citing_ids"))


DEDUP_LOG = "line_id bigint, file_id bigint, line_no int, line string"


def run_citation_dedup(lines: DataFrame, files: DataFrame, out: str, checkpoint: str) -> None:
    """Append each line_id of the streamed citation files to ``out`` exactly once, as stored."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = unseen_rows(batch, read_batches(batch.sparkSession, out, DEDUP_LOG), batch_id)
        write_attempt(new.select("line_id", "file_id", "line_no", "line"), out, batch_id)

    run_available(delivered_rows(lines, files, "citations", clean=False).writeStream.foreachBatch(write), checkpoint)


def read_citation_dedup(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, DEDUP_LOG).drop("batch_id")


# ------------------------------------------------------------------ amounts


def run_amount_enrichment(
    amount_lines: DataFrame, profile_lines: DataFrame, files: DataFrame, out: str, checkpoint: str
) -> None:
    """Enrich valid amount rows with the profile known when their file arrived.

    Every micro-batch first appends its valid profile rows to a profile
    history (``out/profiles``), then joins its amount rows to that history as
    of arrival time: among profile rows of the account whose file arrived at
    or before the amount file, the latest (arrival, line_id). Enriched rows are
    appended once (``out/enriched``) and never revised.
    """
    a = delivered_rows(amount_lines, files, "amounts").withColumn("dataset", F.lit("amounts"))
    p = delivered_rows(profile_lines, files, "profiles").withColumn("dataset", F.lit("profiles"))
    both = a.unionByName(p)
    spark = amount_lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        profiles, _ = parse_profiles(batch.where(F.col("dataset") == "profiles"), HEADERS["profiles"], keep=("arrived_at",))
        write_attempt(profiles.select("line_id", "account_id", "city", "occupation", "arrived_at"), f"{out}/profiles", batch_id)
        amounts, _ = parse_amounts(batch.where(F.col("dataset") == "amounts"), HEADERS["amounts"], keep=("arrived_at",))
        history = read_profile_history(spark, out).select(
            F.col("account_id").alias("p_account"), F.col("line_id").alias("p_line"),
            "city", "occupation", F.col("arrived_at").alias("p_arrived"),
        )
        known = amounts.join(
            history,
            (amounts["account_id"] == history["p_account"]) & (history["p_arrived"] <= amounts["arrived_at"]),
            "left",
        )
        pick = F.max_by(F.struct("city", "occupation", "p_line"), F.struct("p_arrived", "p_line"))
        enriched = known.groupBy("line_id", "account_id", "amount").agg(pick.alias("p")).select(
            "line_id", "account_id", "amount",
            F.col("p.city").alias("city"), F.col("p.occupation").alias("occupation"),
            F.col("p.p_line").alias("profile_line_id"),
        )
        write_attempt(enriched, f"{out}/enriched", batch_id)
        batch.unpersist()

    run_available(both.writeStream.foreachBatch(write), checkpoint)


def read_profile_history(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(
        spark, f"{out}/profiles", "line_id bigint, account_id bigint, city string, occupation string, arrived_at timestamp"
    ).drop("batch_id")


def read_amount_enrichment(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(
        spark, f"{out}/enriched",
        "line_id bigint, account_id bigint, amount decimal(18,2), city string, occupation string, profile_line_id bigint",
    ).drop("batch_id")


def add_balances(changes: DataFrame) -> DataFrame:
    """One row for each account: the sum of its amounts, and whether it has had its alert."""
    return changes.groupBy("account_id").agg(F.sum("balance").cast("decimal(38,2)").alias("balance"), F.max("alerted").alias("alerted"))


def run_overdraft_alerts(amount_lines: DataFrame, files: DataFrame, out: str, checkpoint: str) -> None:
    """Append one alert to ``out/alerts`` for every account whose balance falls below zero.

    Balances follow the order in which files arrived, then line_id. Between
    batches, ``out/balances`` keeps what each account holds and whether it has had
    its alert. A file that reaches the stream in a later batch than files that arrived
    after it counts from that batch on, since alerts are never revised.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        amounts, _ = parse_amounts(batch, HEADERS["amounts"], keep=("arrived_at",))
        balances = MergedTable(spark, f"{out}/balances", "account_id bigint, balance decimal(38,2), alerted boolean", add_balances)
        # What an account held before is its first entry, so even the busiest account needs no join.
        held = balances.changes_before(batch_id).join(amounts.select("account_id").distinct(), "account_id", "left_semi")
        no = F.lit(None)
        entries = amounts.select("account_id", "arrived_at", "line_id", F.col("amount").cast("decimal(38,2)"), F.lit(0).alias("alert")).unionByName(
            add_balances(held).select(
                "account_id", no.cast("timestamp").alias("arrived_at"), no.cast("bigint").alias("line_id"),
                F.col("balance").alias("amount"), F.col("alerted").cast("int").alias("alert"),
            )
        )
        totals = running_totals(entries, ["account_id"], ["arrived_at", "line_id"], {"balance": F.col("amount"), "alerts": F.col("alert")})
        first = F.min_by(F.struct("line_id", "balance", "arrived_at"), F.struct("arrived_at", "line_id")).alias("first")
        alerts = totals.where("line_id IS NOT NULL AND balance < 0 AND alerts = 0").groupBy("account_id").agg(first).select(
            "account_id", "first.line_id", F.col("first.balance").cast("decimal(38,2)").alias("balance"), "first.arrived_at"
        ).persist()
        write_attempt(alerts, f"{out}/alerts", batch_id)
        balances.add(
            amounts.select("account_id", F.col("amount").cast("decimal(38,2)").alias("balance"), F.lit(False).alias("alerted")).unionByName(
                alerts.select("account_id", F.lit(0).cast("decimal(38,2)").alias("balance"), F.lit(True).alias("alerted"))
            ), batch_id,
        )
        alerts.unpersist()
        batch.unpersist()

    run_available(delivered_rows(amount_lines, files, "amounts").writeStream.foreachBatch(write), checkpoint)


def read_overdraft_alerts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/alerts", "account_id bigint, line_id bigint, balance decimal(38,2), arrived_at timestamp").drop("batch_id")
