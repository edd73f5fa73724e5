"""Plain text files in and out: line reading and ``key<TAB>value`` output."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.functions.text import comma_fields
from keyedjobs.sources.landing import is_hidden


def read_lines(spark: SparkSession, paths: str | list[str], recursive: bool = False) -> DataFrame:
    """One row (``line``) per line of the given files, folders or globs.

    LF, CR and CRLF all end a line, and a byte-order mark at the start of a
    file is left out. Files whose names start with ``_`` or ``.`` are skipped.
    Subfolders are read only with ``recursive``, or by a glob.
    """
    files = spark.read.option("recursiveFileLookup", recursive).text(paths)
    # Spark's listing lets names such as "_a=b" pass.
    return files.where(~is_hidden(F.col("_metadata.file_name"))).select(F.col("value").alias("line"))


def read_delimited(
    spark: SparkSession, paths: str | list[str], sep: str = ",", header: str | None = None
) -> DataFrame:
    """(line, fields): lines cut at ``sep`` into positional text fields.

    Trailing empty fields are dropped; quotes are not interpreted and nothing
    is trimmed or typed. ``header`` is an exact line text to drop.
    """
    lines = read_lines(spark, paths)
    if header is not None:
        lines = lines.where(F.col("line") != header)
    if sep == ",":
        return lines.select("line", comma_fields("line").alias("fields"))
    quoted = re.escape(sep)
    c = F.col("line")
    fields = F.when(c.rlike(rf"\A(?:{quoted})+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, rf"(?:{quoted})+\z", ""), quoted, -1)
    )
    return lines.select("line", fields.alias("fields"))


def sort_by_key(df: DataFrame, key: str, single_partition: bool = False) -> DataFrame:
    """Order rows by the key's UTF-8 bytes (``10`` before ``9``, ``B`` before ``a``).

    By default the sort is range partitioned, so partitions in order hold
    ascending key ranges; ``single_partition`` sorts everything in one task.
    """
    if single_partition:
        return df.repartition(1).sortWithinPartitions(key)
    return df.orderBy(key)


def write_kv_text(
    df: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str,
    single_file: bool = False,
) -> None:
    """Write ``key<TAB>value`` lines ordered by key bytes into a new folder.

    The write fails if ``path`` already exists. By default the output is range
    partitioned into several part files whose concatenation is in key order;
    ``single_file`` funnels everything through one task to make one file.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    rows = df.select(k.alias("_key"), v.cast("string").alias("_value"))
    if single_file:
        rows = rows.repartition(1).sortWithinPartitions("_key")
    else:
        rows = rows.orderBy("_key")
    (
        rows.select(F.concat(F.col("_key"), F.lit("\t"), F.col("_value")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def read_kv_text(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read ``key<TAB>value`` lines back as two string columns."""
    raw = spark.read.text(path)
    return raw.select(
        F.substring_index("value", "\t", 1).alias(key),
        F.expr("substring(value, char_length(substring_index(value, '\t', 1)) + 2)").alias(value),
    )
