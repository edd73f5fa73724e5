"""Terms that are probably misspelt, found by what is left of them after an edit.

Two terms are one edit apart if one becomes the other by inserting, deleting or
replacing a character, or by swapping two neighbours. Then one of these texts
is the same for both: a term and the other without one character, a term and
the other with two characters swapped, or both with the same place blanked.
Such texts are compared by hashes that follow from running sums over the term,
so a term of a thousand characters gives thousands of numbers, not texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedjobs.storage import store

WHOLE, EDITED, BLANKED = 0, 1, 2  # what a hash stands for
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so they have inverses modulo 2 ** 64


def edit_hashes(terms: list[str], suggesting: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term's index, kind, two hashes) by which terms find others, or with ``suggesting`` are found."""
    sizes = np.array([len(term) for term in terms], np.int64)
    codes = np.frombuffer("".join(terms).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    term = np.repeat(np.arange(sizes.size), sizes)
    at = np.arange(codes.size)
    swapped = np.flatnonzero((at + 1 < ends[term]) & (codes != np.roll(codes, -1)))  # the first of two different neighbours
    hashes = []
    for multiplier in MULTIPLIERS:
        up = np.full(codes.size + 2, multiplier, np.uint64)
        down = np.full(codes.size + 2, pow(multiplier, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        up, down = np.cumprod(up), np.cumprod(down)
        values = (codes ^ (codes << np.uint64(31))) * np.uint64(multiplier)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[at])])
        whole = (sums[ends] - sums[starts]) * down[starts]
        first = starts[term]
        without = (sums[at] - sums[first]) * down[first] + (sums[ends[term]] - sums[at + 1]) * down[first + 1]
        blanked = whole[term] + (np.uint64(1) - values) * up[at - first]
        here, place = values[swapped], up[swapped - first[swapped]]
        change = (values[np.minimum(swapped + 1, max(0, codes.size - 1))] - here) * place * np.uint64((1 - multiplier) % (1 << 64))
        edited = np.concatenate([without, whole[term[swapped]] + change]) if suggesting else whole
        hashes.append(np.concatenate([whole if suggesting else without, edited, blanked]).view(np.int64))
    every = np.arange(sizes.size)
    groups = (every, np.concatenate([term, term[swapped]]), term) if suggesting else (term, every, term)
    kinds = np.repeat([WHOLE, EDITED, BLANKED], [group.size for group in groups])
    return np.concatenate(groups), kinds, np.stack(hashes)


def hashed(terms: DataFrame, suggesting: bool) -> DataFrame:
    """(id, n, kind, a, b) for terms of (id, term, n)."""

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Few characters at a time, as each gives several rows.
            part = batch["term"].str.len().cumsum() // 100_000
            for _, rows in batch.groupby(part):
                index, kinds, (a, b) = edit_hashes(rows["term"].tolist(), suggesting)
                yield pd.DataFrame({"id": rows["id"].to_numpy()[index], "n": rows["n"].to_numpy()[index], "kind": kinds, "a": a, "b": b})

    return terms.select("id", "term", "n").mapInPandas(edits, "id bigint, n bigint, kind int, a bigint, b bigint")


def suggest_spellings(terms: DataFrame, min_chars: int = 4, min_ratio: int = 10) -> DataFrame:
    """(term, n, suggestion, n_suggestion) for terms with a neighbour ``min_ratio`` times as frequent.

    ``terms`` holds every term once with its number of occurrences, n. The most
    frequent neighbour is suggested, of equally frequent ones the first in byte
    order. Terms shorter than ``min_chars`` get no suggestion but may be one.
    """
    # Numbered in byte order, so that ids settle ties.
    terms = store(terms.where(F.col("term").isNotNull()).orderBy("term").withColumn("id", F.monotonically_increasing_id()), "terms")
    key = ["kind", "a", "b"]
    # One term for each hash is enough: if the most frequent one isn't frequent enough, no other is.
    best = hashed(terms.where(F.col("n") >= min_ratio), suggesting=True).groupBy(*key).agg(
        F.max(F.struct("n", (-F.col("id")).alias("order"))).alias("best")
    )
    rare = terms.where(F.char_length("term") >= min_chars)
    found = (
        hashed(rare, suggesting=False).join(store(best, "spellings"), key).where(F.col("best.n") >= F.col("n") * min_ratio)
        .groupBy("id").agg(F.max("best").alias("best"))
    )
    suggestions = terms.select((-F.col("id")).alias("order"), F.col("term").alias("suggestion"))
    return (
        found.select("id", "best.order", F.col("best.n").alias("n_suggestion")).join(suggestions, "order")
        .join(terms, "id").select("term", "n", "suggestion", "n_suggestion")
    )
