"""Queries over the text dataset: lines, tokens, word counts and anagram groups.

Tokens are maximal runs of characters other than space, tab, LF, CR and form
feed, compared byte for byte. A word's anagram signature is its code points in
ascending order. Words are the distinct tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.functions.text import n_code_points, signature, tokens
from keyedjobs.operators import words as W
from keyedjobs.operators.completions import complete_terms
from keyedjobs.operators.deliveries import corpus_by_day, utc_day
from keyedjobs.operators.ladders import word_ladders
from keyedjobs.operators.spelling import suggest_spellings
from keyedjobs.sources.landing import Landing, join_files

TOP_WORDS_K = 100
TOP_WORDS_PER_FILE_K = 10
LARGEST_GROUPS_K = 20
MIN_GROUP_SIZE = 2
# Lines whose words a task compares at a time, about, which bounds its memory.
LINES_PER_TASK = 50_000
HEAVY_HITTER_SHARE = 0.005
DISTINCT_WORDS_RSD = 0.005


def text_lines(spark: SparkSession, base_dir: str, with_files: tuple[str, ...] = ()) -> DataFrame:
    """Live, cleaned text lines (line_id, file_id, line_no, line, ...)."""
    return Landing(spark, base_dir).live_lines("text", with_files)


def text_tokens(spark: SparkSession, base_dir: str, positions: bool = False) -> DataFrame:
    """One row per token occurrence: line_id, file_id, word (and position if asked)."""
    return W.tokenize(text_lines(spark, base_dir), keep=("line_id", "file_id"), positions=positions)


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct word once with its signature and length."""
    return W.with_signature(W.distinct_words(text_tokens(spark, base_dir)))


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.word_count(text_tokens(spark, base_dir))


# ---------------------------------------------------------------- lines, tokens


def read_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live text lines cut into pieces at every remaining CR (LF, CR and CRLF end lines)."""
    lines = text_lines(spark, base_dir)
    return lines.select(
        "line_id",
        F.posexplode(F.split(F.col("line"), "\r", -1)).alias("piece", "line"),
    )


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token occurrence: line_id, position, word."""
    return text_tokens(spark, base_dir, positions=True).select("line_id", "position", "word")


def word_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct word with its anagram signature and length in code points."""
    return vocabulary(spark, base_dir).select("word", "signature", "n_chars")


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token over all live text lines: (word, n)."""
    return word_counts(spark, base_dir)


# ------------------------------------------------------------------- anagrams


def anagram_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(signature, n_words) for signatures shared by two or more distinct words."""
    return W.anagram_counts(vocabulary(spark, base_dir), MIN_GROUP_SIZE)


def anagram_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(signature, words) for the same groups, words sorted by bytes."""
    return W.anagram_lists(vocabulary(spark, base_dir), MIN_GROUP_SIZE).select("signature", "words")


def anagram_count_split_commas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group sizes measured in comma-separated pieces of the words (the literal rule)."""
    return W.anagram_piece_counts(vocabulary(spark, base_dir), MIN_GROUP_SIZE)


def anagram_list_split_commas(spark: SparkSession, base_dir: str) -> DataFrame:
    """(signature, words) for groups whose words hold two or more comma-separated pieces."""
    return W.anagram_piece_lists(vocabulary(spark, base_dir), MIN_GROUP_SIZE)


def largest_anagram_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k groups with the most distinct words, ranked (ties by signature)."""
    groups = W.anagram_counts(vocabulary(spark, base_dir), MIN_GROUP_SIZE)
    top = W.ranked(groups, [F.col("n_words").desc(), F.col("signature")], LARGEST_GROUPS_K)
    # Only the k winning groups have their member lists built.
    members = vocabulary(spark, base_dir).join(top.select("signature"), "signature", "left_semi")
    lists = members.groupBy("signature").agg(F.sort_array(F.collect_list("word")).alias("words"))
    return top.join(lists, "signature").select(
        F.col("rank").cast("int"), "signature", "n_words", "words"
    )


def anagram_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unordered pair of distinct words that are anagrams of each other."""
    return W.anagram_pairs(vocabulary(spark, base_dir), MIN_GROUP_SIZE)


def anagram_groups_across_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each group spreads over files: files touched and most members in one file."""
    toks = text_tokens(spark, base_dir)
    parts = Landing(spark, base_dir).lines("text").count() // LINES_PER_TASK + 1
    file_words = toks.select("file_id", "word").distinct().select("file_id", signature("word").alias("signature")).repartition(parts, "signature")
    vocab = W.with_signature(W.distinct_words(toks))
    groups = W.anagram_counts(vocab, MIN_GROUP_SIZE)
    per_file = (
        file_words.join(groups.select("signature"), "signature", "left_semi")
        .groupBy("signature", "file_id")
        .agg(F.count(F.lit(1)).alias("words_in_file"))
    )
    spread = per_file.groupBy("signature").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.max("words_in_file").alias("max_words_in_one_file"),
    )
    return groups.join(spread, "signature").select(
        "signature", "n_words", "n_files", "max_words_in_one_file"
    )


def anagram_group_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group: total occurrences of its words and its most frequent member."""
    counts = word_counts(spark, base_dir).withColumn("signature", signature("word"))
    return (
        counts.groupBy("signature")
        .agg(
            F.count(F.lit(1)).alias("n_words"),
            F.sum("n").alias("n_occurrences"),
            F.min_by(F.struct("word", "n"), F.struct((-F.col("n")).alias("neg_n"), F.col("word"))).alias("top"),
        )
        .where(F.col("n_words") >= MIN_GROUP_SIZE)
        .select("signature", "n_words", "n_occurrences", F.col("top.word").alias("top_word"), F.col("top.n").alias("top_n"))
    )


def folded_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """(term, n): word counts merged after case, compatibility and edge-punctuation folding."""
    return W.fold_counts(word_counts(spark, base_dir))


def folded_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return folded_terms(spark, base_dir)


def spelling_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely misspellings with the far more frequent term one edit away."""
    return suggest_spellings(folded_terms(spark, base_dir))


def word_completions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent terms for every beginning that several terms share."""
    return complete_terms(folded_terms(spark, base_dir))


def anagram_ladders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that grow out of shorter ones by one letter at a time, with a longest way there."""
    return word_ladders(vocabulary(spark, base_dir))


def folded_anagram_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anagram groups of folded terms: (signature, words, n_words)."""
    terms = folded_terms(spark, base_dir).select(F.col("term").alias("word"))
    return W.anagram_lists(W.with_signature(terms), MIN_GROUP_SIZE).select("signature", "words", "n_words")


# ------------------------------------------------------------- per-file views


def live_text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return Landing(spark, base_dir).live_files("text")


def file_text_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per live text file: lines, blank lines, tokens, distinct words, longest line."""
    lines = text_lines(spark, base_dir).select(
        "file_id", F.size(tokens("line")).alias("n_tok"), n_code_points("line").alias("n_chars")
    )
    line_stats = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("n_tok") == 0).alias("n_blank_lines"),
        F.sum("n_tok").alias("n_tokens"),
        F.max("n_chars").alias("max_line_chars"),
    )
    file_words = (
        text_tokens(spark, base_dir).select("file_id", "word").distinct()
        .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_words"))
    )
    files = live_text_files(spark, base_dir).select("file_id", "path")
    out = files.join(line_stats, "file_id", "left").join(file_words, "file_id", "left")
    return out.select(
        "file_id",
        "path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_lines", "n_blank_lines", "n_tokens", "n_words", "max_line_chars")],
    )


def word_count_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """(file_id, word, n): occurrences of each word in each live file."""
    return W.word_count_by(text_tokens(spark, base_dir), ["file_id"])


def inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, file_ids, n): the live files holding each word, and its total count."""
    per_file = word_count_by_file(spark, base_dir)
    return per_file.groupBy("word").agg(
        F.sort_array(F.collect_list("file_id")).alias("file_ids"), F.sum("n").alias("n")
    )


def document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, n_files, n_lines): live files and line rows containing each word."""
    toks = text_tokens(spark, base_dir)
    per_file = (
        toks.select("word", "file_id", "line_id").distinct()
        .groupBy("word", "file_id").agg(F.count(F.lit(1)).alias("lines_in_file"))
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("lines_in_file").alias("n_lines")
    )


def word_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, first_modified, first_arrived, n_files) over the live files holding the word."""
    file_words = text_tokens(spark, base_dir).select("word", "file_id").distinct()
    files = live_text_files(spark, base_dir).select("file_id", "modified_at", "arrived_at")
    return (
        join_files(file_words, files)
        .groupBy("word")
        .agg(
            F.min("modified_at").alias("first_modified"),
            F.min("arrived_at").alias("first_arrived"),
            F.count(F.lit(1)).alias("n_files"),
        )
    )


def tf_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term frequency times inverse document frequency per (file, word)."""
    per_file = word_count_by_file(spark, base_dir)
    file_totals = per_file.groupBy("file_id").agg(F.sum("n").alias("file_tokens"))
    doc_freq = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = file_totals.select(F.count(F.lit(1))).scalar()
    scored = join_files(per_file, file_totals).join(doc_freq, "word")
    tf = F.col("n") / F.col("file_tokens")
    idf = F.ln(n_docs / F.col("df"))
    return scored.select(
        "file_id", "word", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tf_idf")
    )


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k most frequent words, ranked by count then bytes."""
    ranked = W.ranked(word_counts(spark, base_dir), [F.col("n").desc(), F.col("word")], TOP_WORDS_K)
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def top_words_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k most frequent words of each live file, ranked within the file."""
    ranked = W.ranked(
        word_count_by_file(spark, base_dir),
        [F.col("n").desc(), F.col("word")],
        TOP_WORDS_PER_FILE_K,
        partition=["file_id"],
    )
    return ranked.select("file_id", F.col("rank").cast("int"), "word", "n")


def duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line texts (with at least one token) found on two or more live rows."""
    lines = text_lines(spark, base_dir).where(F.size(tokens("line")) > 0)
    return (
        lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_id").alias("n_files"))
        .where(F.col("n_rows") >= 2)
    )


# ---------------------------------------------------------- corpus statistics


def bigram_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """(first, second, n): adjacent token pairs within each line row."""
    toks = text_lines(spark, base_dir).select(tokens("line").alias("t"))
    n_pairs = F.greatest(F.size("t") - 1, F.lit(0))
    pairs = toks.select(
        F.explode(
            F.zip_with(
                F.slice("t", 1, n_pairs),
                F.slice("t", 2, n_pairs),
                lambda a, b: F.struct(a.alias("first"), b.alias("second")),
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


def word_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacent words that occur together more often than chance explains."""
    return W.associations(bigram_count(spark, base_dir), "first", "second", min_n=2)


def monthly_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms that mark the text files written in a month, more frequent there than chance explains."""
    lines = text_lines(spark, base_dir, ("modified_at",)).where(F.col("modified_at").isNotNull())
    month = F.date_format(utc_day("modified_at"), "yyyy-MM").alias("month")
    counts = W.word_count_by(W.tokenize(lines.select("line", month), keep=("month",), positions=False), ["month"])
    return W.associations(W.fold_counts(counts, ("month",)), "month", "term").select(
        "month", "term", "n", "n_term", "n_month", "score"
    )


def corpus_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, tokens and distinct words of the text corpus at the end of each day with a delivery."""
    landing = Landing(spark, base_dir)
    return corpus_by_day(landing.files.where(F.col("dataset") == "text"), landing.visible_lines("text"))


def token_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """(n_chars, n_tokens, n_words) by token length in code points."""
    counts = word_counts(spark, base_dir).withColumn("n_chars", n_code_points("word"))
    return counts.groupBy("n_chars").agg(
        F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_words")
    )


def character_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """(code_point, character, n): occurrences of each code point inside tokens."""
    counts = word_counts(spark, base_dir)
    chars = counts.select(F.explode(F.split("word", "")).alias("character"), "n")
    return (
        chars.groupBy("character")
        .agg(F.sum("n").alias("n"))
        .select(F.ascii("character").alias("code_point"), "character", "n")
    )


def corpus_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: files, lines, blank lines, tokens, distinct words, bytes, longest line in tokens."""
    lines = text_lines(spark, base_dir).select(
        F.size(tokens("line")).alias("n_tok"), F.octet_length("line").alias("n_bytes")
    )
    stats = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("n_tok") == 0).alias("n_blank_lines"),
        F.coalesce(F.sum("n_tok"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce(F.max("n_tok"), F.lit(0)).cast("bigint").alias("max_tokens_per_line"),
    )
    n_files = live_text_files(spark, base_dir).select(F.count(F.lit(1))).scalar()
    n_words = W.distinct_words(text_tokens(spark, base_dir)).select(F.count(F.lit(1))).scalar()
    return stats.select(
        n_files.alias("n_files"), "n_lines", "n_blank_lines", "n_tokens",
        n_words.alias("n_words"), "n_bytes", "max_tokens_per_line",
    )


# --------------------------------------------------------------- approximate


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (0.5% standard error)."""
    return text_tokens(spark, base_dir).agg(
        F.approx_count_distinct("word", DISTINCT_WORDS_RSD).cast("double").alias("n_words_estimate")
    )


def approx_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words making up at least 0.5% of all tokens.

    Counts come from the partially aggregated word count, which is already
    cheap at any scale, so the reported counts are exact; the threshold is a
    scalar subquery over the same counts.
    """
    counts = word_counts(spark, base_dir)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(HEAVY_HITTER_SHARE) * total).select(
        "word", F.col("n").cast("double").alias("n_estimate")
    )
