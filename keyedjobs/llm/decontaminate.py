"""Find benchmark passages in documents by greedy string tiling.

Runs of a few words that a document shares with a benchmark item are found by
joining Karp-Rabin hashes. Every item is then tiled with the document: the
longest match is marked first, then the longest that overlaps no marked word,
and so on. An item counts as leaked if enough of it is covered, so passages
that were cut up and reordered are found too.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.llm.common import read_table, text_slices
from keyedjobs.llm.word_ids import FACTOR, byte_classes, mixed, word_ids
from keyedjobs.storage import store

# Bytes that separate words: all ASCII characters but letters and digits.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def seed_hashes(rows: DataFrame, seed_words: int) -> DataFrame:
    """(id, n_words, seeds): the hash of every run of ``seed_words`` words of ``text``, in order."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = byte_classes(SEPARATORS)
        for batch in text_slices(batches, "text", 1 << 20):
            ids, counts = word_ids(batch.column("text"), classes)
            total = max(0, ids.size - seed_words + 1)
            rolling = np.zeros(total, np.uint64)
            for k in range(seed_words):
                rolling = rolling * np.uint64(FACTOR) + ids[k : k + total]
            # Runs that reach into the next text do not count.
            ends = np.cumsum(counts)
            own = np.arange(total) + seed_words <= np.repeat(ends, counts)[:total]
            sizes = np.maximum(counts - seed_words + 1, 0)
            seeds = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(mixed(rolling[own]).view(np.int64))
            )
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), seeds], ["id", "n_words", "seeds"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, seeds array<bigint>")


def tile(item: list[int], places: list[int], seeds: list[int], seed_words: int) -> int:
    """Number of the item's words that greedy tiling covers.

    ``item`` has the item's seed hashes in order; ``seeds`` are those found in
    the document at ``places``.
    """
    where = defaultdict(list)
    for at, seed in enumerate(item):
        where[seed].append(at)
    matches, running = [], {}  # (-words, item position, document position); runs by diagonal
    for place, seed in sorted(zip(places, seeds)):
        for at in where[seed]:
            start, last = running.get(place - at, (at, None))
            if last is not None and last + 1 != at:
                matches.append((start - last - seed_words, start, start + place - at))
                start = at
            running[place - at] = (start, at)
    matches += [(start - last - seed_words, start, start + shift) for shift, (start, last) in running.items()]
    heapq.heapify(matches)
    item_marked, doc_marked = set(), set()
    while matches:
        size, at, place = heapq.heappop(matches)
        free = [k for k in range(-size) if at + k not in item_marked and place + k not in doc_marked]
        if len(free) == -size:
            item_marked.update(range(at, at - size))
            doc_marked.update(range(place, place - size))
            continue
        begin = 0
        for k in range(1, len(free) + 1):  # what longer matches left of it
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - begin >= seed_words:
                    heapq.heappush(matches, (begin - k, at + free[begin], place + free[begin]))
                begin = k
    return len(item_marked)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, min_coverage: float = 0.5,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """(id, item, coverage) of every document that covers at least ``min_coverage`` of an item's words.

    Words are runs of letters and digits, A-Z in lower case. Items of fewer
    than ``seed_words`` words cannot be found. Texts are read whole; null ones
    have no words. Repeated documents and items give one row; rows with a null
    id are not looked at, since a result could not name them.
    """
    named = lambda df, key, text: df.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    items = store(
        seed_hashes(named(benchmark, item_column, item_text_column), seed_words).where("size(seeds) > 0")
        .select(F.col("id").alias("item"), F.col("n_words").alias("item_words"), F.col("seeds").alias("item_seeds")),
        "benchmark-items",
    )
    wanted = store(items.select("item", F.explode(F.array_distinct("item_seeds")).alias("seed")).distinct(), "benchmark-seeds")
    shared = (
        seed_hashes(named(docs, id_column, text_column), seed_words)
        .select("id", F.posexplode("seeds").alias("place", "seed"))
        .join(wanted, "seed")
        .groupBy("id", "item")
        .agg(F.collect_set(F.struct("place", "seed")).alias("found"))
        # A document with too few shared runs cannot reach the coverage.
        .join(items.dropDuplicates(["item"]), "item")
        .where(F.size("found") + (seed_words - 1) * F.size("found") >= min_coverage * F.col("item_words"))
        .select("id", "item", "item_words", "item_seeds", F.col("found.place").alias("places"), F.col("found.seed").alias("seeds"))
    )

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(name) for name in ("item_words", "item_seeds", "places", "seeds"))
            covered = [
                tile(seeds.as_py(), places.as_py(), found.as_py(), seed_words) / words.as_py() for words, seeds, places, found in zip(*columns)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("item"), pa.array(covered, pa.float64())], ["id", "item", "coverage"])

    types = {name: shared.schema[name].dataType.simpleString() for name in ("id", "item")}
    return (
        shared.mapInArrow(tiled, f"id {types['id']}, item {types['item']}, coverage double")
        .where(F.col("coverage") >= min_coverage)
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "coverage")
    )


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
