"""Typed ingest of delimited lines, with invalid lines set aside in a quarantine table.

Each parser returns ``(valid, quarantine)``: the typed rows and the rejected
lines (line_id, file_id, line). Header lines belong to neither. Columns named in ``keep`` (for example a
file's arrived_at) are carried through to the typed rows. Validation is
a pure column expression, so both outputs come from one scan each and the
decision for a line never depends on other lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedjobs.functions.text import comma_fields, comma_pieces

# An account or patent number: one to eighteen ASCII digits (fits a bigint).
NUMBER = r"\A[0-9]{1,18}\z"
# An amount: optional minus, one to sixteen digits, optionally a point and two digits.
AMOUNT = r"\A-?[0-9]{1,16}(\.[0-9]{2})?\z"


def _split(
    lines: DataFrame, header: str, valid: Column, typed: list[Column], keep: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    body = lines.where(F.col("line") != header).withColumn("_valid", valid)
    good = body.where(F.col("_valid")).select(*typed, *keep)
    bad = body.where(~F.col("_valid")).select("line_id", "file_id", "line")
    return good, bad


def parse_amounts(lines: DataFrame, header: str = "id,name,amount", keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(line_id, file_id, account_id, name, amount decimal(18,2)) from ``id,name,amount`` lines."""
    p = comma_pieces("line")
    valid = (F.size(p) == 3) & F.get(p, 0).rlike(NUMBER) & F.get(p, 2).rlike(AMOUNT)
    return _split(
        lines,
        header,
        valid,
        [
            "line_id",
            "file_id",
            F.get(p, 0).cast("bigint").alias("account_id"),
            F.get(p, 1).alias("name"),
            F.get(p, 2).cast("decimal(18,2)").alias("amount"),
        ],
        keep,
    )


# The same fields after leading spaces; the name is quoted whole, or has no comma.
REPAIRABLE = r'\A *([0-9]{1,18}),("[^"]*"|[^,]*),(-?[0-9]{1,16}(?:\.[0-9]{2})?)\z'


def repair_amounts(lines: DataFrame, header: str = "id,name,amount") -> tuple[DataFrame, DataFrame]:
    """Like ``parse_amounts``, but lines with one plain reading are typed too, and marked as ``repaired``.

    Such a line has spaces before its id, or a name in double quotes, which may
    hold commas. The quotes around a repaired name are left out.
    """
    valid, damaged = parse_amounts(lines, header)
    field = lambda n: F.regexp_extract("line", REPAIRABLE, n)
    name = field(2)
    repaired = damaged.where(F.col("line").rlike(REPAIRABLE)).select(
        "line_id", "file_id", field(1).cast("bigint").alias("account_id"),
        F.when(name.rlike(r'\A"[^"]*"\z'), F.regexp_replace(name, '"', "")).otherwise(name).alias("name"),
        field(3).cast("decimal(18,2)").alias("amount"), F.lit(True).alias("repaired"),
    )
    typed = valid.withColumn("repaired", F.lit(False)).unionByName(repaired)
    return typed, damaged.where(~F.col("line").rlike(REPAIRABLE))


def parse_profiles(lines: DataFrame, header: str = "id,city,occupation", keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(line_id, file_id, account_id, city, occupation) from ``id,city,occupation`` lines."""
    p = comma_pieces("line")
    valid = (F.size(p) == 3) & F.get(p, 0).rlike(NUMBER)
    return _split(
        lines,
        header,
        valid,
        [
            "line_id",
            "file_id",
            F.get(p, 0).cast("bigint").alias("account_id"),
            F.get(p, 1).alias("city"),
            F.get(p, 2).alias("occupation"),
        ],
        keep,
    )


def parse_citations(lines: DataFrame, header: str = '"CITING","CITED"', keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(line_id, file_id, citing, cited) from lines of exactly two decimal patent numbers.

    A trailing comma is allowed, since trailing empty fields are dropped.
    """
    f = comma_fields("line")
    valid = (F.size(f) == 2) & F.get(f, 0).rlike(NUMBER) & F.get(f, 1).rlike(NUMBER)
    return _split(
        lines,
        header,
        valid,
        [
            "line_id",
            "file_id",
            F.get(f, 0).cast("bigint").alias("citing"),
            F.get(f, 1).cast("bigint").alias("cited"),
        ],
        keep,
    )


def quarantine_reason(dataset: str, line: str = "line") -> Column:
    """The first validation rule a rejected line breaks, as a short label.

    Rules are checked in order: blank line, a single field, wrong number of
    pieces (quoted text holding a comma shows up here), a space before the id,
    an id that is not one to eighteen digits, then the dataset's own value rule.
    """
    c = F.col(line)
    pieces = comma_pieces(line)
    fields = comma_fields(line)
    n_expected = 2 if dataset == "citations" else 3
    n = F.size(fields) if dataset == "citations" else F.size(pieces)
    first = F.get(fields if dataset == "citations" else pieces, 0)
    rule = (
        F.when(F.trim(c) == "", F.lit("blank"))
        .when(F.size(fields) == 1, F.lit("one field"))
        .when(n < n_expected, F.lit("too few fields"))
        .when(n > n_expected, F.lit("too many fields"))
        .when(first.startswith(" "), F.lit("space before id"))
        .when(~first.rlike(NUMBER), F.lit("bad id"))
    )
    if dataset == "amounts":
        amount = F.get(pieces, 2)
        rule = rule.when(amount == "", F.lit("empty amount")).when(~amount.rlike(AMOUNT), F.lit("bad amount"))
    if dataset == "citations":
        rule = rule.when(~F.get(fields, 1).rlike(NUMBER), F.lit("bad cited number"))
    return rule.otherwise(F.lit("other"))
