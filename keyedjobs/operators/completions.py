"""The most frequent terms that begin with what someone has typed so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedjobs.functions.text import code_points
from keyedjobs.operators.words import ranked
from keyedjobs.storage import store


def shared_start(a: Column, b: Column) -> Column:
    """How many code points two different texts both begin with; null if one is null."""
    same = F.zip_with(code_points(a), code_points(b), lambda x, y: x.eqNullSafe(y))
    return F.array_position(same, False) - 1


def complete_terms(terms: DataFrame, k: int = 5) -> DataFrame:
    """(prefix, rank, term, n): the ``k`` most frequent terms for every prefix that two or more begin with.

    ``terms`` holds each term once with its number of occurrences, n. Equally
    frequent terms follow each other in byte order.

    In byte order, the terms with one prefix lie together. So what a term shares
    with any other, it shares with the one before or after it, and a long term
    gives no row for the prefixes that are its own.
    """
    placed = store(
        terms.where(F.col("term").isNotNull()).repartitionByRange("term").withColumn("_part", F.spark_partition_id()), "terms-in-order"
    )
    # The terms next to a part's first and last one lie in other parts.
    parts = Window.orderBy("_part")
    ends = placed.groupBy("_part").agg(F.min("term").alias("first"), F.max("term").alias("last")).select(
        "_part", F.lag("last").over(parts).alias("_before"), F.lead("first").over(parts).alias("_after")
    )
    inside = Window.partitionBy("_part").orderBy("term")
    before, after = F.lag("term").over(inside), F.lead("term").over(inside)
    beside = placed.withColumns({"_previous": before, "_next": after}).join(store(ends, "term-parts"), "_part")
    shared = F.greatest(
        shared_start(F.col("term"), F.coalesce("_previous", "_before")), shared_start(F.col("term"), F.coalesce("_next", "_after"))
    )
    prefixes = (
        beside.select("term", "n", shared.alias("_shared")).where(F.col("_shared") > 0)
        .select(F.explode(F.sequence(F.lit(1), F.col("_shared").cast("int"))).alias("_size"), "term", "n")
        .select(F.substring("term", F.lit(1), F.col("_size")).alias("prefix"), "term", "n")
    )
    # Each task keeps its own first k terms of a prefix, so a common first letter moves few rows.
    return ranked(prefixes, [F.desc("n"), F.asc("term")], k, ["prefix"]).select("prefix", "rank", "term", "n")
