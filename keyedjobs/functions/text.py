"""Scalar column expressions over text.

Everything here except ``fold_term`` is a built-in Spark SQL expression, so it
runs inside whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters that separate tokens: space, tab, line feed, carriage return
# and form feed. Vertical tab, no-break space and ideographic space are not
# separators and stay inside tokens.
SEPARATOR_CHARS = " \t\n\r\f"
TOKEN_PATTERN = "[^" + SEPARATOR_CHARS + "]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Maximal runs of non-separator characters, in order; null for a null line."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def code_points(word: Column | str) -> Column:
    """The word as an array of one-code-point strings (never half a surrogate pair)."""
    return F.split(_col(word), "")


def signature(word: Column | str) -> Column:
    """Anagram signature: the word's code points in ascending order.

    Sorting one-code-point strings by their UTF-8 bytes is the same as sorting
    the code points numerically.
    """
    return F.array_join(F.sort_array(code_points(word)), "")


def n_code_points(word: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(word))


def comma_pieces(line: Column | str) -> Column:
    """The line cut at every comma, empty pieces (trailing ones too) kept."""
    return F.split(_col(line), ",", -1)


def comma_fields(line: Column | str) -> Column:
    """The line cut at every comma with trailing empty fields dropped.

    ``a,b,,`` gives [a, b]; ``a,,b`` gives [a, "", b]; the empty line gives
    one empty field and a line of commas only gives none. Quotes are not
    interpreted and nothing is trimmed.
    """
    c = _col(line)
    return F.when(c.rlike(r"\A,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, r",+\z", ""), ",", -1)
    )


def field_at(fields: Column | str, index: int, strict: bool = True) -> Column:
    """Field ``index`` of a fields array.

    With ``strict`` a row that lacks the field fails the query with a clear
    message, whatever the session's ANSI setting; otherwise it gives null.
    """
    f = _col(fields)
    value = F.get(f, index)
    if not strict:
        return value
    return F.when(F.size(f) > index, value).otherwise(
        F.raise_error(F.lit(f"line has no field at index {index}"))
    )


@F.pandas_udf(T.StringType())
def _fold_udf(words: pd.Series) -> pd.Series:
    # The helper lives inside the UDF so that it travels with it to the Python
    # workers, which need not have this package installed.
    def fold(token: str | None) -> str | None:
        if token is None:
            return None
        term = unicodedata.normalize("NFKC", token).lower()
        start, end = 0, len(term)
        while start < end and unicodedata.category(term[start]).startswith("P"):
            start += 1
        while end > start and unicodedata.category(term[end - 1]).startswith("P"):
            end -= 1
        return term[start:end] or None

    return words.map(fold)


def fold_term(word: Column | str) -> Column:
    """Fold a token to a search term: NFKC, lower case, edge punctuation removed.

    Spark has no Unicode normalisation expression, so this one step runs as an
    Arrow-batched pandas UDF. Callers apply it to distinct tokens, not to every
    occurrence. An empty result is null.
    """
    return _fold_udf(_col(word))
