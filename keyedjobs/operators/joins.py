"""Joining delimited lines on the exact text of one field.

Keys are compared as text, byte for byte, so ``0123`` does not match ``123``.
The cardinality profile (lines per key and side) is computed by one
aggregation over the tagged union of both sides, which keeps constant state
per key however hot it is; the narrower joins are read off that profile
instead of building the m x n product first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedjobs.functions.text import comma_fields, field_at

LEFT, RIGHT = 1, 2


def key_by_field(lines: DataFrame, index: int, line_col: str = "line", strict: bool = True) -> DataFrame:
    """(join_key, line): the zero-based field ``index`` of each line, whole line kept.

    A line without the field fails the query when ``strict``; otherwise it is dropped.
    """
    keyed = lines.select(field_at(comma_fields(line_col), index, strict).alias("join_key"), F.col(line_col).alias("line"))
    return keyed if strict else keyed.where(F.col("join_key").isNotNull())


def union_tagged(left: DataFrame, right: DataFrame) -> DataFrame:
    """(join_key, line, side): both keyed inputs, tagged 1 (left) and 2 (right)."""
    return left.select("join_key", "line", F.lit(LEFT).alias("side")).unionByName(
        right.select("join_key", "line", F.lit(RIGHT).alias("side"))
    )


def key_cardinality(left: DataFrame, right: DataFrame) -> DataFrame:
    """(join_key, n_left, n_right, n_pairs) for every key on either side."""
    tagged = union_tagged(left, right).where(F.col("join_key").isNotNull())
    return (
        tagged.groupBy("join_key")
        .agg(F.count_if(F.col("side") == LEFT).alias("n_left"), F.count_if(F.col("side") == RIGHT).alias("n_right"))
        .withColumn("n_pairs", F.col("n_left") * F.col("n_right"))
    )


def equi_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """(join_key, left_line, right_line): every pair of lines with equal keys."""
    l = left.select("join_key", F.col("line").alias("left_line"))
    r = right.select("join_key", F.col("line").alias("right_line"))
    return l.join(r, "join_key", "inner")


def join_on_columns(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Every pair of rows with equal keys: join_key, then the other columns with ``left_`` or ``right_`` before their names.

    Values keep their types; null keys match nothing.
    """

    def side(df: DataFrame, key: str, prefix: str) -> DataFrame:
        return df.select(F.col(key).alias("join_key"), *(F.col(f"`{name}`").alias(prefix + name) for name in df.columns if name != key))

    return side(left, left_key, "left_").join(side(right, right_key, "right_"), "join_key")


def one_to_one_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs for keys held by exactly one line on each side, in a single aggregation."""
    tagged = union_tagged(left, right).where(F.col("join_key").isNotNull())
    return (
        tagged.groupBy("join_key")
        .agg(
            F.count_if(F.col("side") == LEFT).alias("n_left"),
            F.count_if(F.col("side") == RIGHT).alias("n_right"),
            F.max(F.when(F.col("side") == LEFT, F.col("line"))).alias("left_line"),
            F.max(F.when(F.col("side") == RIGHT, F.col("line"))).alias("right_line"),
        )
        .where((F.col("n_left") == 1) & (F.col("n_right") == 1))
        .select("join_key", "left_line", "right_line")
    )


def paired_keys(cardinality: DataFrame) -> DataFrame:
    """Keys with exactly two lines over both sides: (join_key, n_left, n_right)."""
    return cardinality.where(F.col("n_left") + F.col("n_right") == 2).select("join_key", "n_left", "n_right")


def unmatched_keys(cardinality: DataFrame) -> DataFrame:
    """Keys present on one side only: (join_key, side, n_lines)."""
    one_sided = cardinality.where((F.col("n_left") == 0) | (F.col("n_right") == 0))
    return one_sided.select(
        "join_key",
        F.when(F.col("n_right") == 0, F.lit("left")).otherwise(F.lit("right")).alias("side"),
        F.greatest("n_left", "n_right").alias("n_lines"),
    )
