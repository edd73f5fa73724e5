"""Text quality by weak supervision, in DataFrame operations only.

Simple rules vote that a document is good or bad, or abstain. No rule is
trusted as it stands: expectation-maximisation over all documents estimates
how often each rule casts each vote on good and on bad documents, and the
posterior probability of being good replaces a filter that all rules must pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.llm.common import read_table
from keyedjobs.storage import store

BLANKS = " \t\n\x0b\f\r"
RUN = 8  # words of a repeated run
GOOD, BAD, ABSTAIN = 1, -1, 0


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a struct ``m`` of counts over the whole text of every row; a null text has no words.

    ``n_repeat_words`` counts the words inside runs of eight words that occur
    twice or more in the text. Runs are compared by 64-bit hashes, which are
    doubled from one word to eight; only texts with a repeated hash are sorted.
    The struct comes out of a generator, which keeps Spark from counting anew
    for every later use of a count.
    """
    text, rest = F.coalesce(F.col(text_column), F.lit("")), F.lit(1 << 30)
    out = (
        docs.withColumn("_words", F.filter(F.split(text, f"[{BLANKS}]+"), lambda word: word != ""))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(BLANKS)) != ""))
        .withColumn("_runs", F.transform("_words", lambda word: F.xxhash64(word)))
    )
    for half in (1, 2, 4):
        out = out.withColumn("_runs", F.zip_with("_runs", F.slice("_runs", half + 1, rest), lambda a, b: F.xxhash64(a, b)))
    at = lambda hash, n: F.struct(hash.alias("hash"), n.alias("at"))
    both = lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))
    step = lambda a, b: F.least(F.coalesce(b - a, F.lit(RUN)), F.lit(RUN))
    return (
        out.withColumn("_runs", F.slice("_runs", 1, F.greatest(F.size("_words") - (RUN - 1), F.lit(0))))
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(F.transform("_runs", at))))
        .withColumn("_starts", F.flatten(F.zip_with("_sorted", F.slice("_sorted", 2, rest), both)))
        .withColumn("_starts", F.sort_array(F.array_distinct("_starts")))
        .withColumn("_covered", F.zip_with("_starts", F.slice("_starts", 2, rest), step))
        .withColumn("m", F.explode(F.array(F.struct(*(count.cast("bigint").alias(name) for name, count in {
            "n_words": F.size("_words"),
            "word_chars": F.length(F.array_join("_words", "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
            "n_repeat_words": F.coalesce(F.aggregate("_covered", F.lit(0), lambda total, n: total + n), F.lit(0)),
            "n_lines": F.size("_lines"),
            "n_distinct_words": F.size(F.array_distinct("_words")),
            "n_exclaims": F.regexp_count(text, F.lit("[!?]")),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
        }.items())))))
        .drop("_words", "_lines", "_runs", "_sorted", "_starts", "_covered")
    )


def base_failed(m: Column) -> Column:
    """Too short, or over 30 % of the words in repeated runs: never kept, whatever the votes."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def votes(m: Column) -> dict[str, Column]:
    """The vote of every rule: good, bad or abstain. Texts without words get no vote but on length."""
    words, share = m["n_words"], lambda name, of="n_words": m[name] / m[of]
    size = m["word_chars"] / words
    rules = {
        "length": (words < 20, words >= 50),
        "word_size": ((size < 2) | (size > 15), size.between(3, 10)),
        "symbols": (share("n_symbols") > 0.1, m["n_symbols"] == 0),
        "repeats": (share("n_repeat_words") > 0.3, m["n_repeat_words"] == 0),
        "lines": (share("n_dup_lines", "n_lines") > 0.3, m["n_dup_lines"] == 0),
        "variety": (share("n_distinct_words") < 0.1, share("n_distinct_words") > 0.4),
        "shouting": (share("n_exclaims") > 0.1, m["n_exclaims"] == 0),
        "capitals": (share("n_capitals", "word_chars") > 0.3, share("n_capitals", "word_chars") < 0.1),
    }
    given = lambda bad, good: F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)
    return {
        name: given(bad, good) if name == "length" else F.when(words > 0, given(bad, good)).otherwise(ABSTAIN)
        for name, (bad, good) in rules.items()
    }


def named_votes(m: Column) -> Column:
    """All votes on a document as an array of texts such as ``length 1``."""
    return F.array(*(F.concat(F.lit(f"{rule} "), vote) for rule, vote in votes(m).items()))


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of a good document before any vote, and what every vote of every rule adds.

    An abstention says nothing either way.
    """

    prior: float
    weights: dict[str, dict[int, float]]

    def posterior(self, cast: Column) -> Column:
        """Probability of being good, given the votes as ``named_votes`` writes them."""
        # One map instead of many numbers in the expression: Spark need not compile it again for every model.
        weights = F.create_map(*(F.lit(x) for rule, by_vote in self.weights.items() for vote, weight in by_vote.items() for x in (f"{rule} {vote}", weight)))
        return 1 / (1 + F.exp(-F.aggregate(cast, F.lit(self.prior), lambda odds, vote: odds + F.coalesce(F.try_element_at(weights, vote), F.lit(0.0)))))


def fit_votes(measured: DataFrame, tolerance: float = 1e-3) -> VoteModel:
    """Estimate how good and bad documents are voted on, from all rows that the base rules leave open.

    Equal combinations of votes are counted first, which leaves at most
    3 ** (number of rules) rows however many documents there are. Each step
    then sums expected counts over them, starting from the belief that one
    bad vote makes a document bad, until no probability moves by more than
    ``tolerance``. Every vote counts once more than seen, so that an empty
    table gives even odds. A good vote never counts against a document, nor a
    bad one for it: rules are taken to be no worse than chance.
    """
    rules = list(votes(F.col("m")))
    patterns = store(
        measured.where(~base_failed(F.col("m"))).groupBy(named_votes(F.col("m")).alias("cast")).count().coalesce(1), "vote-patterns"
    ).coalesce(1)
    good = F.when(F.exists("cast", lambda vote: vote.endswith(f" {BAD}")), 0.1).otherwise(0.9)
    before: list[float] = []
    while True:
        counted = (
            patterns.select("count", good.alias("good"), F.explode("cast").alias("vote"))
            .groupBy("vote").agg(F.sum(F.col("count") * F.col("good")).alias("good"), F.sum(F.col("count") * (1 - F.col("good"))).alias("bad"))
            .collect()  # three votes a rule at most
        )
        sums = {f"{rule} {vote} {side}": 0.0 for rule in rules for vote in (GOOD, BAD, ABSTAIN) for side in ("good", "bad")}
        sums |= {f"{row['vote']} {side}": row[side] for row in counted for side in ("good", "bad")}
        total = {side: 1 + sum(sums[f"length {vote} {side}"] for vote in (GOOD, BAD, ABSTAIN)) for side in ("good", "bad")}
        cast_by = lambda rule, side: sums[f"{rule} {GOOD} {side}"] + sums[f"{rule} {BAD} {side}"]
        rate = lambda rule, vote, side: (sums[f"{rule} {vote} {side}"] + 1) / (cast_by(rule, side) + 2)
        ratio = lambda rule, vote: math.log(rate(rule, vote, "good") / rate(rule, vote, "bad"))
        model = VoteModel(
            math.log(total["good"] / total["bad"]),
            {rule: {GOOD: max(0.0, ratio(rule, GOOD)), BAD: min(0.0, ratio(rule, BAD))} for rule in rules},
        )
        now = [rate(rule, BAD, side) for rule in rules for side in ("good", "bad")]
        if before and max(abs(a - b) for a, b in zip(before, now)) <= tolerance:
            return model
        before, good = now, model.posterior(F.col("cast"))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, measures, base_failed, quality, kept) of every row, ``quality`` being the probability that it is good.

    One row comes out per row, repeated rows and null ids included; a null
    text counts as empty and is not kept. Other columns are ignored.
    """
    measured = store(measure(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))).select("id", "m"), "quality-measures")
    model = fit_votes(measured)
    judged = measured.withColumn("base_failed", base_failed(F.col("m"))).withColumn("quality", model.posterior(named_votes(F.col("m"))))
    counts = [F.col(f"m.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select(
        F.col("id").alias(id_column), *counts, "base_failed", (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality"
    )


def keep_good(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that are judged good, with all their columns."""
    texts = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_column).alias("text"))
    model = fit_votes(measure(texts.select("text")))
    good = ~base_failed(F.col("m")) & (model.posterior(named_votes(F.col("m"))) >= 0.5)
    return measure(texts).where(good).select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"))
