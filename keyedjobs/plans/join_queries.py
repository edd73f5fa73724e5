"""Queries joining live amount lines (left) to live profile lines (right) on field text.

Header and empty lines are dropped from both sides; the key is field 0 of
each line unless an index is given, compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.operators import joins as J
from keyedjobs.operators.words import ranked
from keyedjobs.sources.landing import Landing

SKEW_TOP_K = 20


def keyed_sides(spark: SparkSession, base_dir: str, left_index: int = 0, right_index: int = 0) -> tuple[DataFrame, DataFrame]:
    landing = Landing(spark, base_dir)
    left = J.key_by_field(landing.content_lines("amounts"), left_index)
    right = J.key_by_field(landing.content_lines("profiles"), right_index)
    return left, right


def equi_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of an amount line and a profile line with equal field-0 text."""
    return J.equi_join(*keyed_sides(spark, base_dir))


def join_key_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """(join_key, n_left, n_right, n_pairs) for every key on either side."""
    return J.key_cardinality(*keyed_sides(spark, base_dir))


def one_to_one_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs only for keys with exactly one line on each side."""
    return J.one_to_one_join(*keyed_sides(spark, base_dir))


def paired_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys held by exactly two lines in total, with their split between sides."""
    return J.paired_keys(join_key_cardinality(spark, base_dir))


def unmatched_join_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys present on one side only, with the side and its line count."""
    return J.unmatched_keys(join_key_cardinality(spark, base_dir))


def join_skew_top_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keys contributing most pairs to the join, found without running it."""
    card = join_key_cardinality(spark, base_dir).where(F.col("n_pairs") >= 1)
    total = card.select(F.sum("n_pairs")).scalar()
    top = ranked(
        card,
        [F.col("n_pairs").desc(), F.col("n_left").desc(), F.col("join_key")],
        SKEW_TOP_K,
    )
    return top.select(
        F.col("rank").cast("int"), "join_key", "n_left", "n_right", "n_pairs",
        (F.col("n_pairs") / total).alias("share"),
    )


def typed_equi_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount lines as stored with all columns of their deliveries."""
    landing = Landing(spark, base_dir)
    return J.join_on_columns(landing.lines("amounts"), landing.files, "file_id", "file_id")
