"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within a few bits of each other are linked. Each one is put into
a table for every mask of a covering family: whichever bits two fingerprints
differ in, as long as there are no more than the radius, one of the masks
leaves all of them out, so the two meet there. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.llm.common import read_table, text_slices
from keyedjobs.operators.graph import component_labels
from keyedjobs.storage import store

BITS = 64
BLOCK = 2048  # fingerprints of a bucket that are compared with one other such block at a time


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs of non-blank characters with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()  # bytes: only ASCII letters and blanks count
    width = min(shingle_words, len(words))
    if not width:
        return 0
    total, ones = len(words) - width + 1, np.zeros(BITS, np.int64)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    for part in batched(shingles, 1 << 14):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(42)), "<u8", len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint as a signed 64-bit number."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values = [fingerprint(text or b"", shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.int64())], ["id", "fingerprint"])

    return docs.mapInArrow(hashed, f"id {docs.schema['id'].dataType.simpleString()}, fingerprint bigint")


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one avoids any ``radius`` or fewer bit positions.

    Every bit position has a non-zero vector of radius + 1 bits, and so has
    every mask; a mask keeps the positions whose vector has an odd product
    with its own. For up to ``radius`` positions there is always a mask
    vector with an even product with all of theirs.
    """
    vectors = range(1, 1 << (radius + 1))
    position = [vectors[bit % len(vectors)] for bit in range(BITS)]
    return [sum(((v & p).bit_count() % 2) << bit for bit, p in enumerate(position)) for v in vectors]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that connect whatever all such links connect, without cycles."""
    links, left = [], values
    while left.size:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            value = reached.pop()
            near = np.bitwise_count(left ^ value) <= radius
            if near.any():
                links += [(int(value), int(other)) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def fingerprint_links(values: DataFrame, radius: int) -> DataFrame:
    """(u, v) pairs of distinct ``fingerprint`` values that connect all within ``radius`` bits.

    A bucket is compared in blocks of bounded size, each pair of blocks in a
    group of its own, so a bucket that holds a large share of the values is
    spread over many tasks. Only links that join parts are returned, not all
    pairs.
    """
    tables = [F.struct(F.lit(n).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask))).alias("key")) for n, mask in enumerate(covering_masks(radius))]
    placed = values.select("fingerprint", F.inline(F.array(*tables)))
    shared = store(
        placed.groupBy("table", "key").count().where("count > 1")
        .select("table", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")),
        "simhash-buckets",
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    groups = (
        placed.join(shared, ["table", "key"])
        .select("table", "key", "fingerprint", own.alias("own"), other.alias("other"))
        .groupBy("table", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list("fingerprint").alias("values"))
        .select("values")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for values in batch.column("values") for pair in spanning_links(values.values.to_numpy(), radius)]
            u, v = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    return groups.mapInArrow(link, "u bigint, v bigint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that links lead to, a row's own
    included. Texts are read whole; null and blank ones share fingerprint zero.
    One row comes out per row, repeated rows included. A null id counts only
    where a component has no other; its component_id is then null.
    """
    marked = store(fingerprints(docs, shingle_words, id_column, text_column), "simhash-fingerprints")
    values = store(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-values")
    labels = component_labels(fingerprint_links(values, radius)).withColumnRenamed("id", "fingerprint")
    member = store(
        values.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")),
        "simhash-members",
    )
    smallest = store(member.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash-components")
    classes = store(member.join(smallest, "component").select("fingerprint", "component_id"), "simhash-classes")
    return marked.join(classes, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
