"""Typed ingest of the delimited datasets, and account-level queries on top of it."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.functions.text import comma_fields
from keyedjobs.operators import accounts as A
from keyedjobs.operators.ingest import parse_amounts, parse_citations, parse_profiles, quarantine_reason, repair_amounts
from keyedjobs.operators.sharing import pseudonym
from keyedjobs.sources.landing import HEADERS, Landing
from keyedjobs.storage import store


def amounts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) amount rows of the live amount lines."""
    return parse_amounts(Landing(spark, base_dir).live_lines("amounts"), HEADERS["amounts"])


def profiles(spark: SparkSession, base_dir: str, with_files: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) profile rows; ``with_files`` adds file columns such as arrived_at."""
    lines = Landing(spark, base_dir).live_lines("profiles", with_files)
    return parse_profiles(lines, HEADERS["profiles"], keep=with_files)


def citation_edges(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) typed citation edges of the live citation lines."""
    return parse_citations(Landing(spark, base_dir).live_lines("citations"), HEADERS["citations"])


def amount_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    valid, _ = amounts(spark, base_dir)
    return valid.select("line_id", "account_id", "name", "amount")


def profile_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    valid, _ = profiles(spark, base_dir)
    return valid.select("line_id", "file_id", "account_id", "city", "occupation")


def citation_edge_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    valid, _ = citation_edges(spark, base_dir)
    return valid.select("line_id", "file_id", "citing", "cited")


def current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    valid, _ = profiles(spark, base_dir, with_files=("arrived_at",))
    return A.current_profiles(valid)


def profile_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current profile per account (latest arrival, then greatest line_id)."""
    return current_profiles(spark, base_dir).select("account_id", "city", "occupation", "updated_at", "line_id")


def account_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.account_totals(amount_ingest(spark, base_dir))


def amount_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.amount_by_city(amount_ingest(spark, base_dir), current_profiles(spark, base_dir))


def numeric_key_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid amount row with every valid profile row of the same numeric account."""
    a = amount_ingest(spark, base_dir).select("account_id", F.col("line_id").alias("amount_line_id"), "amount")
    p = profile_ingest(spark, base_dir).select(
        "account_id", F.col("line_id").alias("profile_line_id"), "city", "occupation"
    )
    return a.join(p, "account_id").select(
        "account_id", "amount_line_id", "profile_line_id", "amount", "city", "occupation"
    )


def amounts_with_current_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid amount row with its account's current city and occupation (null if none)."""
    # Once stored, the profiles are joined by a shuffle of their own, in which Spark can split the house account.
    cur = store(current_profiles(spark, base_dir).select("account_id", "city", "occupation"), "current-profiles")
    return amount_ingest(spark, base_dir).join(cur, "account_id", "left").select(
        "line_id", "account_id", "name", "amount", "city", "occupation"
    )


def profile_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.profile_conflicts(profile_ingest(spark, base_dir))


def duplicate_amount_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount line texts on two or more live rows, with the number of live files holding them."""
    lines = Landing(spark, base_dir).content_lines("amounts")
    return (
        lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_id").alias("n_files"))
        .where(F.col("n_rows") >= 2)
    )


def field_count_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live lines of the delimited datasets counted by number of comma fields."""
    landing = Landing(spark, base_dir)
    parts = []
    for dataset in ("amounts", "profiles"):
        lines = landing.live_lines(dataset)
        parts.append(
            lines.select(
                F.lit(dataset).alias("dataset"),
                F.size(comma_fields("line")).alias("n_fields"),
                (F.col("line") == HEADERS[dataset]).alias("is_header"),
            )
        )
    both = parts[0].unionByName(parts[1])
    return both.groupBy("dataset", "n_fields").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("is_header").alias("n_header_lines")
    )


def read_delimited_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live amount lines as positional text fields (no quoting, trimming or typing), header dropped."""
    lines = Landing(spark, base_dir).live_lines("amounts").where(F.col("line") != HEADERS["amounts"])
    return lines.select("line_id", comma_fields("line").alias("fields")).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def amount_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the amounts, damaged lines with one plain reading included, and those beyond repair; return the amounts."""
    typed, beyond = repair_amounts(Landing(spark, base_dir).live_lines("amounts"), HEADERS["amounts"])
    store(beyond, "amounts-beyond-repair")
    return store(typed.select("line_id", "account_id", "name", "amount", "repaired"), "amounts-repaired")


def account_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid amount with its place in its account's ledger and the balance after it."""
    lines = Landing(spark, base_dir).live_lines("amounts", ("arrived_at",))
    return A.ledger(parse_amounts(lines, HEADERS["amounts"], keep=("arrived_at",))[0])


def credit_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which credit pays which charge, oldest first; charges not paid in full go to a table."""
    payments, open_charges = A.settle(account_ledger(spark, base_dir))
    store(open_charges, "open-charges")
    return payments


def shareable_tables(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Write the valid amounts and profiles with pseudonyms for account numbers and names; return both.

    The same secret gives the same pseudonyms in every run. Without one, the
    environment variable ``PSEUDONYM_SECRET`` is used, and if that is unset, a new
    random secret that nobody learns, so this run's tables join only each other.
    """
    secret = secret or os.environ.get("PSEUDONYM_SECRET") or secrets.token_hex(32)
    account = pseudonym("account_id", "account", secret).alias("account_key")
    none = F.lit(None)
    shared_amounts = amount_ingest(spark, base_dir).select(
        F.lit("amounts").alias("dataset"), "line_id", account, pseudonym("name", "name", secret).alias("name_key"), "amount",
        none.cast("string").alias("city"), none.cast("string").alias("occupation"),
    )
    shared_profiles = profile_ingest(spark, base_dir).select(
        F.lit("profiles").alias("dataset"), "line_id", account, none.cast("string").alias("name_key"),
        none.cast("decimal(18,2)").alias("amount"), "city", "occupation",
    )
    return store(shared_amounts, "shareable-amounts").unionByName(store(shared_profiles, "shareable-profiles"))


def amount_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live amount lines that are neither the header nor well formed: (line_id, file_id, line)."""
    return amounts(spark, base_dir)[1]


def profile_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live profile lines that are neither the header nor well formed: (line_id, file_id, line)."""
    return profiles(spark, base_dir)[1]


def citation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live citation lines that are neither the header nor two decimal numbers: (line_id, file_id, line)."""
    return citation_edges(spark, base_dir)[1]


def quarantine_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dataset, reason, n_lines, example): rejected lines of the typed ingests by first broken rule.

    The example is the smallest rejected line text (by bytes) with that reason.
    """
    parts = []
    for dataset, rejected in (
        ("amounts", amount_quarantine(spark, base_dir)),
        ("profiles", profile_quarantine(spark, base_dir)),
        ("citations", citation_quarantine(spark, base_dir)),
    ):
        parts.append(rejected.select(F.lit(dataset).alias("dataset"), quarantine_reason(dataset).alias("reason"), "line"))
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return both.groupBy("dataset", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line").alias("example")
    )


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """(account_id, city, occupation, valid_from, valid_to, line_id): profile states over arrival time.

    Every delivery counts, since one that was replaced later was current before.
    """
    lines = Landing(spark, base_dir).visible_lines("profiles", ("arrived_at",))
    valid, _ = parse_profiles(lines, HEADERS["profiles"], keep=("arrived_at",))
    return A.profile_history(valid)
