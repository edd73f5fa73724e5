"""Score documents with a word bigram model learned from the corpus.

A word's probability after another is (c(both) + m * p(word)) / (c(first) + m),
where c counts training tokens, p is the word's own smoothed probability and m
is ``strength``. In logarithms the part that depends on both words and the part
that depends on one are added, and every word of a text is the first of a pair
once and the second once. So all that a word adds to a score can be worked out
where the occurrences of that word are gathered, and the model never has to be
in one place: each group of words gets a trie of its own. What a group adds to
neighbouring documents goes back in one row, and they are added up together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.llm.common import read_table, text_slices
from keyedjobs.llm.elias_fano import BigramTrie
from keyedjobs.llm.word_ids import BLANKS, byte_classes, mixed, word_ids
from keyedjobs.storage import store

END = np.uint64(1)  # ends every text, and stands before its first word
GROUP_TOKENS = 2_000_000  # occurrences that one task looks at together
BLOCK_TOKENS = 4_000_000  # tokens of neighbouring documents that are sent out together


def token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, training flags, numbers of tokens and tokens of successive blocks of documents."""
    classes, parts, size = byte_classes(BLANKS), [], 0
    for batch in text_slices(batches, "text", 1 << 20):
        ids, counts = word_ids(batch.column("text"), classes)
        tokens = np.full(ids.size + counts.size, END)
        words = np.ones(tokens.size, bool)
        words[np.cumsum(counts + 1) - 1] = False
        tokens[words] = ids
        parts.append((batch.column("id"), batch.column("train").to_numpy(zero_copy_only=False), counts + 1, tokens))
        size += tokens.size
        if size >= BLOCK_TOKENS:
            yield joined(parts)
            parts, size = [], 0
    if parts:
        yield joined(parts)


def joined(parts: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    ids, *arrays = zip(*parts)
    return pa.concat_arrays(ids), *map(np.concatenate, arrays)


def before(tokens: np.ndarray) -> np.ndarray:
    """A 32-bit id of the token before each one."""
    return (np.concatenate([[END], tokens[:-1]]) >> np.uint64(32)).astype(np.uint32)


def pair_keys(words: np.ndarray, previous: np.ndarray) -> np.ndarray:
    return mixed(words ^ (previous.astype(np.uint64) << np.uint64(17)))


def lookup(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Counts of ``keys`` in a sorted table of (keys, counts), 0 for others."""
    known, counts = table
    at = np.minimum(np.searchsorted(known, keys), max(0, known.size - 1))
    return np.where(known[at] == keys, counts[at], 0) if known.size else np.zeros(keys.size, np.int64)


def frequent(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys that occur more than ``least`` times. There are fewer of them than tokens / least."""
    rows = sorted((row.key % (1 << 64), row.n) for row in counts.where(F.col("n") > least).collect())
    return np.array([key for key, _ in rows], np.uint64), np.array([n for _, n in rows], np.int64)


def counted(docs: DataFrame, among: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """(key, n): training counts of words, or of pairs of the words in ``among``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, train, sizes, tokens in token_blocks(batches):
            chosen = np.repeat(train, sizes)
            if among is not None:
                often = lookup(among, tokens) > 0
                chosen &= often & np.concatenate([[True], often[:-1]])
                tokens = pair_keys(tokens, before(tokens))
            keys, n = np.unique(tokens[chosen], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

    return docs.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, train: str, strength: float = 2000.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those for which the SQL condition ``train`` holds.

    Returns id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (words on their own) and score (each word after the one before
    it). Tokens are runs of non-blank characters, A-Z in lower case, and an end
    for each text. A null text is empty. Rows with equal ids, or null ones,
    count as one document: their tokens and scores are added up.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.expr(train), F.lit(False)).alias("train"))
    words = store(counted(docs), "model-words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    groups = max(1, total // GROUP_TOKENS)
    # A word with a large share of all tokens is split by the word before it, and a pair with one by document.
    often = frequent(words, total / groups / 4)
    often_pairs = frequent(counted(docs, often), total / groups / 4)
    id_type = docs.schema["id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for block, (ids, train, sizes, tokens) in enumerate(token_blocks(batches)):
            doc, previous = np.repeat(np.arange(sizes.size), sizes), before(tokens)
            place, pairs = tokens.copy(), pair_keys(tokens, previous)
            split = lookup(often, tokens) > 0
            place[split] = pairs[split]
            split = lookup(often_pairs, pairs) > 0
            place[split] += mixed(doc[split].astype(np.uint64))
            group = (mixed(place) % np.uint64(groups)).astype(np.uint16 if groups < 1 << 16 else np.uint32)
            order = np.argsort(group, kind="stable")
            used, starts = np.unique(group[order], return_index=True)
            for n, start, end in zip(used, starts, [*starts[1:], order.size]):
                own = order[start:end]
                vocabulary, word = np.unique(tokens[own], return_inverse=True)
                of, count = np.unique(doc[own], return_counts=True)
                row = lambda values, kind: pa.array([values], pa.list_(kind))
                names = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([n], pa.int32()),
                    "block": pa.array([part + block], pa.int64()),
                    # The documents are named once for each block.
                    "ids": names if not start else pa.nulls(1, names.type),
                    "sizes": row(sizes if not start else None, pa.int64()),
                    "docs": row(of.astype(np.int32), pa.int32()),
                    "train": row(train[of], pa.bool_()),
                    "counts": row(count.astype(np.int32), pa.int32()),
                    "vocabulary": row(vocabulary.view(np.int64), pa.int64()),
                    "word": row(word.astype(np.int32), pa.int32()),
                    "previous": row(previous[own].view(np.int32), pa.int32()),
                })

    def column(table: pa.Table, name: str) -> list[np.ndarray]:
        return [row.values.to_numpy(zero_copy_only=False) for row in table.column(name) if row.is_valid]

    def score(table: pa.Table) -> pa.Table:
        tokens = np.concatenate([v[w] for v, w in zip(column(table, "vocabulary"), column(table, "word"))]).view(np.uint64)
        previous = np.concatenate(column(table, "previous")).view(np.uint32)
        counts = np.concatenate(column(table, "counts"))
        learned = np.repeat(np.concatenate(column(table, "train")), counts)
        words, word = np.unique(tokens, return_inverse=True)
        own = np.bincount(word[learned], minlength=words.size)
        count = np.maximum(lookup(often, words), own)  # a frequent word is only partly here
        base = (count + 0.1) / (total + 0.1 * (distinct + 1))
        # A frequent pair is only partly here, too, and all of it that was learned may be in other groups.
        chosen = learned | (lookup(often_pairs, pair_keys(tokens, previous)) > 0)
        keys, pair = np.unique((word[chosen].astype(np.uint64) << np.uint64(32)) | previous[chosen], return_inverse=True)
        parent, child = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
        n = np.bincount(pair[learned[chosen]], minlength=keys.size)
        n = np.maximum(n, lookup(often_pairs, pair_keys(words[parent], child)))
        trie = BigramTrie(parent, child, np.log10(n + strength * base[parent]), words.size)
        together = trie.scores(word, previous, np.log10(strength * base)[word])
        alone = np.log10(count + strength)[word]
        doc = np.repeat(np.arange(counts.size), counts)
        ends = pa.array(np.cumsum([0, *map(len, column(table, "docs"))]), pa.int32())
        add = lambda values, kind: pa.ListArray.from_arrays(ends, pa.array(np.bincount(doc, values, counts.size).astype(kind)))
        return table.select(["block", "ids", "sizes", "docs"]).combine_chunks().append_column(
            "known", add(count[word] > 0, np.int32)
        ).append_column("base", add(np.log10(base)[word], np.float64)).append_column("score", add(together - alone, np.float32))

    def add_up(table: pa.Table) -> pa.Table:
        """The documents of a block, from what all groups say of them."""
        sizes, docs = column(table, "sizes")[0], np.concatenate(column(table, "docs"))
        ids = next(row.values for row in table.column("ids") if row.is_valid)
        add = lambda name: pa.array(np.bincount(docs, np.concatenate(column(table, name)), sizes.size))
        return pa.table({
            "id": ids, "n_tokens": sizes, "n_known": add("known").cast(pa.int64()), "base_score": add("base"), "score": add("score"),
        })

    named = f"block bigint, ids array<{id_type}>, sizes array<bigint>, docs array<int>"
    dealt = docs.mapInArrow(deal, f"""part int, {named}, train array<boolean>, counts array<int>,
        vocabulary array<bigint>, word array<int>, previous array<int>""")
    scored = dealt.groupBy("part").applyInArrow(score, f"{named}, known array<int>, base array<double>, score array<float>")
    sums = scored.groupBy("block").applyInArrow(add_up, f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")
    return sums.groupBy(F.col("id").alias(id_column)).agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, a tenth of which the model has not seen."""
    held_out = "crc32(cast(doc_id as string)) % 10 = 0"
    docs = read_table(spark, folder, "documents")
    scores = score_texts(docs, f"not ({held_out})")
    return scores.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
