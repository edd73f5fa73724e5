"""Rollups and lookups over typed amount and profile rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedjobs.operators.running import running_totals
from keyedjobs.storage import store


def current_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per account: the row of the latest-arriving file, then greatest line_id.

    ``profiles`` has account_id, city, occupation, line_id and arrived_at. The
    pick is an aggregate (max_by on (arrived_at, line_id)), so it is computed
    partially before the shuffle and a replay of any delivery cannot change it.
    Columns come from one row, never blended.
    """
    latest = F.max_by(
        F.struct("city", "occupation", "arrived_at", "line_id"),
        F.struct("arrived_at", "line_id"),
    )
    return profiles.groupBy("account_id").agg(latest.alias("p")).select(
        "account_id",
        F.col("p.city").alias("city"),
        F.col("p.occupation").alias("occupation"),
        F.col("p.arrived_at").alias("updated_at"),
        F.col("p.line_id").alias("line_id"),
    )


def account_totals(amounts: DataFrame) -> DataFrame:
    """Per account: lines, exact total, min, max and distinct names."""
    return amounts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("name").alias("n_names"),
    )


def amount_by_city(amounts: DataFrame, current: DataFrame) -> DataFrame:
    """Totals by the current city of each account (null city: no profile).

    Amounts are first reduced to one row per account, so the join with the
    profiles is one-to-one and a busy account adds no skew to it.
    """
    per_account = amounts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("total")
    )
    located = per_account.join(current.select("account_id", "city"), "account_id", "left")
    return located.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("total").cast("decimal(38,2)").alias("total_amount"),
    )


def ledger(amounts: DataFrame) -> DataFrame:
    """(line_id, account_id, entry_no, amount, balance): amounts in order of arrival, then line_id.

    An account with a large share of all entries is spread over many tasks.
    """
    totals = running_totals(
        amounts.select("line_id", "account_id", "arrived_at", "amount"), ["account_id"], ["arrived_at", "line_id"],
        {"entry_no": F.lit(1), "balance": F.col("amount")},
    )
    return totals.select(
        "line_id", "account_id", F.col("entry_no").cast("bigint"), "amount", F.col("balance").cast("decimal(38,2)")
    )


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Accounts whose profile rows disagree on city or occupation."""
    return (
        profiles.groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("city").alias("n_cities"),
            F.count_distinct("occupation").alias("n_occupations"),
            F.sort_array(F.collect_set("city")).alias("cities"),
        )
        .where((F.col("n_cities") > 1) | (F.col("n_occupations") > 1))
    )


def profile_history(profiles: DataFrame) -> DataFrame:
    """Every distinct profile state of each account with the interval it was current.

    ``profiles`` has account_id, city, occupation, line_id and arrived_at.
    Within one delivery the greatest line_id wins (as in the current-profile
    pick); a delivery that repeats the state already in force starts no new
    row. valid_to is the arrival that replaced the state, null while current.
    The per-account windows hold one row per delivery touching the account.
    """
    per_delivery = profiles.groupBy("account_id", "arrived_at").agg(
        F.max_by(F.struct("city", "occupation", "line_id"), F.col("line_id")).alias("p")
    ).select("account_id", "arrived_at", "p.city", "p.occupation", "p.line_id")
    order = Window.partitionBy("account_id").orderBy("arrived_at", "line_id")
    same_as_before = (F.lag("city").over(order).eqNullSafe(F.col("city"))) & (
        F.lag("occupation").over(order).eqNullSafe(F.col("occupation"))
    )
    changes = per_delivery.withColumn("_same", F.coalesce(same_as_before, F.lit(False))).where(~F.col("_same"))
    return changes.select(
        "account_id", "city", "occupation",
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(order).alias("valid_to"),
        "line_id",
    )


def settle(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Let each account's credits pay its charges, oldest first: the payments, and the charges still open.

    ``entries`` are those of ``ledger``. Charges are positive and credits
    negative amounts. Laid end to end, all charges of an account cover a line of
    cents, and so do all credits; where a charge and a credit overlap, one pays
    the other. Such an overlap begins where one of the two does, and how many of
    either have begun there tells which two they are. Returns
    (charge_line_id, credit_line_id, account_id, paid) and
    (line_id, account_id, unpaid).
    """
    amount = F.col("amount")
    entries = entries.where(amount != 0).select("account_id", "line_id", "entry_no", amount, (amount > 0).cast("int").alias("charge"))
    size = F.abs("amount").cast("decimal(38,2)")
    charges, credits = (
        store(
            running_totals(entries.where(F.col("charge") == side), ["account_id"], ["entry_no"], {"number": F.lit(1), "end": size})
            .withColumn("start", (F.col("end") - size).cast("decimal(38,2)")),
            "settled-entries",
        )
        for side in (1, 0)
    )
    begun = running_totals(
        charges.unionByName(credits).select("account_id", "start", "charge"), ["account_id"], ["start", "charge"],
        {"charge_number": F.col("charge"), "credit_number": 1 - F.col("charge")},
    ).select("account_id", "charge_number", "credit_number")
    named = lambda df, name: df.select("account_id", F.col("number").alias(f"{name}_number"), F.col("line_id").alias(f"{name}_line_id"), F.col("start").alias(f"{name}_start"), F.col("end").alias(f"{name}_end"))
    paid = F.least("charge_end", "credit_end") - F.greatest("charge_start", "credit_start")
    payments = store(
        begun.join(named(charges, "charge"), ["account_id", "charge_number"]).join(named(credits, "credit"), ["account_id", "credit_number"])
        .select("charge_line_id", "credit_line_id", "account_id", paid.cast("decimal(18,2)").alias("paid")).where("paid > 0"),
        "payments",
    )
    settled = payments.groupBy(F.col("charge_line_id").alias("line_id")).agg(F.sum("paid").alias("paid"))
    unpaid = (amount - F.coalesce("paid", F.lit(0))).cast("decimal(18,2)")
    return payments, charges.join(settled, "line_id", "left").select("line_id", "account_id", unpaid.alias("unpaid")).where("unpaid > 0")
