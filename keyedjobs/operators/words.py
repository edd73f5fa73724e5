"""Word statistics over tokenized lines.

All operators take and return DataFrames. Counting always aggregates
partially before the shuffle, so a very frequent word costs one row per task,
not one row per occurrence, on its way to the reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedjobs.functions.text import fold_term, n_code_points, signature, tokens
from keyedjobs.storage import store


def tokenize(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",), positions: bool = True
) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, position (0-based), word.

    Null, blank and whitespace-only lines give no rows. Without ``positions``
    the position column is left out.
    """
    if not positions:
        return lines.select(*keep, F.explode(tokens(line_col)).alias("word"))
    return lines.select(
        *keep, F.posexplode(tokens(line_col)).alias("position", "word")
    )


def word_count(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences of each distinct word: (word, n)."""
    return words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def word_count_by(words: DataFrame, keys: list[str]) -> DataFrame:
    """Occurrences of each word within each group of ``keys``: (*keys, word, n)."""
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def distinct_members(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value) with repeated values of a group removed, so a word is not its own anagram."""
    return df.select(key, value).distinct()


def filter_groups(df: DataFrame, size_col: str, min_size: int = 2, max_size: int | None = None) -> DataFrame:
    """Keep groups whose size is at least ``min_size`` (and at most ``max_size``)."""
    keep = F.col(size_col) >= min_size
    if max_size is not None:
        keep = keep & (F.col(size_col) <= max_size)
    return df.where(keep)


def anagram_signature(df: DataFrame, col: str = "word") -> DataFrame:
    """Add ``signature``: the word's code points in ascending order."""
    return df.withColumn("signature", signature(col))


def anagram_count(lines: DataFrame, col: str = "line", min_size: int = 2, split_commas: bool = False) -> DataFrame:
    """(signature, n_words) from text lines, or (signature, n_pieces) with ``split_commas``.

    Words are deduplicated before signatures are computed, so each distinct
    word is sorted once however often it occurs.
    """
    vocab = anagram_signature(distinct_members(tokenize(lines, col, keep=(), positions=False), "word", "word"))
    return anagram_piece_counts(vocab, min_size) if split_commas else anagram_counts(vocab, min_size)


def anagram_list(lines: DataFrame, col: str = "line", min_size: int = 2, split_commas: bool = False) -> DataFrame:
    """(signature, words) from text lines: the sorted distinct words of each group.

    With ``split_commas`` a group's size is its number of comma-separated pieces.
    """
    vocab = anagram_signature(distinct_members(tokenize(lines, col, keep=(), positions=False), "word", "word"))
    return anagram_piece_lists(vocab, min_size) if split_commas else anagram_lists(vocab, min_size).select("signature", "words")


def distinct_words(words: DataFrame) -> DataFrame:
    """Each distinct word once."""
    return words.select("word").distinct()


def with_signature(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Add the anagram signature and the length in code points."""
    return words.withColumn("signature", signature(word_col)).withColumn(
        "n_chars", n_code_points(word_col)
    )


def anagram_counts(vocabulary: DataFrame, min_size: int = 2) -> DataFrame:
    """(signature, n_words) for signatures shared by at least ``min_size`` distinct words.

    ``vocabulary`` holds each distinct word once, with its signature.
    """
    return (
        vocabulary.groupBy("signature")
        .agg(F.count(F.lit(1)).alias("n_words"))
        .where(F.col("n_words") >= min_size)
    )


def anagram_lists(vocabulary: DataFrame, min_size: int = 2) -> DataFrame:
    """(signature, words, n_words): the distinct words of each qualifying group, sorted."""
    return (
        vocabulary.groupBy("signature")
        .agg(F.sort_array(F.collect_list("word")).alias("words"), F.count(F.lit(1)).alias("n_words"))
        .where(F.col("n_words") >= min_size)
    )


def anagram_piece_counts(vocabulary: DataFrame, min_pieces: int = 2) -> DataFrame:
    """Group size by comma-separated pieces of the group's words, not by words.

    A word counts as its number of maximal runs of non-comma characters, so
    ``a,b`` counts 2 and ``,`` counts 0.
    """
    return (
        vocabulary.groupBy("signature")
        .agg(F.sum(F.regexp_count(F.col("word"), F.lit("[^,]+"))).cast("bigint").alias("n_pieces"))
        .where(F.col("n_pieces") >= min_pieces)
    )


def anagram_piece_lists(vocabulary: DataFrame, min_pieces: int = 2) -> DataFrame:
    """(signature, words) of the groups that ``anagram_piece_counts`` gives: whole words, sorted."""
    pieces = F.sum(F.regexp_count(F.col("word"), F.lit("[^,]+")))
    return (
        vocabulary.groupBy("signature").agg(F.sort_array(F.collect_list("word")).alias("words"), pieces.alias("n_pieces"))
        .where(F.col("n_pieces") >= min_pieces).select("signature", "words")
    )


def anagram_pairs(vocabulary: DataFrame, min_size: int = 2) -> DataFrame:
    """Every unordered pair of distinct words with one signature: (signature, word_a, word_b).

    The self-join on signature emits only pairs that are part of the result
    (word_a < word_b), so the work is proportional to the output.
    """
    groups = anagram_counts(vocabulary, min_size).select("signature")
    members = vocabulary.select("signature", "word").join(groups, "signature", "left_semi")
    a = members.select("signature", F.col("word").alias("word_a"))
    b = members.select("signature", F.col("word").alias("word_b"))
    return a.join(b, "signature").where(F.col("word_a") < F.col("word_b"))


def ranked(df: DataFrame, order: list[Column], k: int, partition: list[str] | None = None) -> DataFrame:
    """Keep the first ``k`` rows by ``order`` (per ``partition`` if given) with a 1-based rank.

    Without a partition this is a top-k: each task keeps its own k best rows
    and only those reach the final ordering.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def fold_counts(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Merge word counts by folded term (NFKC, lower case, edge punctuation removed).

    Folding runs once per distinct word, after counting, never per occurrence.
    Counts with different ``keys`` stay apart.
    Words that fold to nothing are dropped.
    """
    return (
        counts.withColumn("term", fold_term("word"))
        .where(F.col("term").isNotNull())
        .groupBy(*keys, "term")
        .agg(F.sum("n").alias("n"))
    )


def associations(pairs: DataFrame, first: str, second: str, min_n: int = 1, min_score: float = 10.83) -> DataFrame:
    """Pairs of values that occur together more often than chance explains.

    ``pairs`` holds each pair of ``first`` and ``second`` with its number of
    occurrences, n. The score is the log-likelihood ratio of the two-by-two
    table of all occurrences, with one value or not and the other or not. Above
    10.83, chance alone explains fewer than one pair in a thousand. Returned are
    the pairs that occur ``min_n`` times or more and more often than expected,
    with n_<first> and n_<second>, the occurrences of each value, and score.
    """
    pairs = store(pairs, "pairs")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    margin = lambda side: store(pairs.groupBy(side).agg(F.sum("n").alias(f"n_{side}")), "pair-margins")
    counted = pairs.where(F.col("n") >= min_n).join(margin(first), first).join(margin(second), second)
    n, row, column = F.col("n"), F.col(f"n_{first}"), F.col(f"n_{second}")

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / (row * column.cast("double") / total))).otherwise(0.0)

    score = 2 * (
        cell(n, row, column) + cell(row - n, row, total - column) + cell(column - n, total - row, column)
        + cell(total - row - column + n, total - row, total - column)
    )
    return (
        counted.where(n.cast("decimal(38,0)") * total > row.cast("decimal(38,0)") * column)
        .select(first, second, "n", row, column, score.alias("score")).where(F.col("score") >= min_score)
    )
