"""Delete passages of whole lines that occur earlier in the corpus.

The lines of all documents form one long sequence of line numbers, equal lines
having equal numbers. Its suffixes are sorted by prefix doubling: an order by
the first 1, 2, 4, ... lines gives the order by twice as many. Suffixes that
share enough lines to hold ``min_words`` words form an interval of the suffix
array; all but the first in the corpus begin a later copy. Compared are the
shortest such run from every line and the shortest one up to every line. Any
longer run is covered by those inside it, so the copies found cover together
the maximal repeated runs, and they are deleted. There are at most two runs per
line. Sorting ends at the depth that the longest of them needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.llm.common import read_table, text_slices
from keyedjobs.storage import store


def line_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line with a word: its number among these (at), in the text (first, from 0), and its digest in two halves.

    The shortest run from there on that holds ``min_words`` words has ``least``
    lines (null if the text ends before). Runs of up to ``most`` lines hold
    fewer words without their first line, so no shorter one ends where they do.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows: list[tuple] = []
            for n, text in enumerate(batch.column("text").to_pylist()):
                lines = [(k, len(line.split()), line) for k, line in enumerate((text or b"").split(b"\n"))]
                lines = [line for line in lines if line[1]]
                end = held = 0
                for at, (first, words, line) in enumerate(lines):
                    while held < min_words and end < len(lines):
                        held += lines[end][1]
                        end += 1
                    digest = xxhash.xxh3_128_digest(line)
                    least = end - at if held >= min_words else None
                    held -= words
                    while end < len(lines) and held + lines[end][1] < min_words:
                        held += lines[end][1]
                        end += 1
                    rows.append((
                        n, at, int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True),
                        least, end - at, first,
                    ))
            n, *columns = zip(*rows) if rows else [()] * 7
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(n, pa.int32())), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc", "at", "a", "b", "least", "most", "first"],
            )

    doc = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(suffixes, f"doc {doc}, at int, a bigint, b bigint, least int, most int, first int")


def ranked(suffixes: DataFrame, a: str, b: str) -> DataFrame:
    """Suffixes with the ``rank`` of their (a, b) instead; those that share it with no other are left out."""
    shared = suffixes.groupBy(F.col(a).alias("_a"), F.col(b).alias("_b")).count().where("count > 1")
    # The numbers follow the sort order, and storing them fixes them.
    ranks = store(shared.orderBy("_a", "_b").select("_a", "_b", F.monotonically_increasing_id().alias("rank")), "line-ranks")
    return suffixes.withColumnsRenamed({a: "_a", b: "_b"}).join(ranks, ["_a", "_b"]).drop("_a", "_b")


def later_copies(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc, first, last): runs of lines with ``min_words`` words that occur earlier in the corpus."""
    lines = store(line_suffixes(docs, min_words), "lines")
    # Lines that occur once are gone before repeated rows are made one.
    suffixes, depth, copies = store(ranked(lines, "a", "b").distinct(), "line-suffixes"), 1, None
    suffixes = suffixes.withColumn("last", F.col("first"))  # where the lines compared so far end
    while True:
        ahead = suffixes.select("doc", F.col("at").alias("to"), F.col("rank").alias("next"), "last")
        # Two ranks by depth lines, overlapping as needed, compare runs of depth to 2 * depth - 1 lines.
        runs = store(
            suffixes.where((F.col("least") < 2 * depth) & (F.col("most") >= depth))
            .select("doc", "at", "rank", "first", F.explode(F.sequence(F.greatest("least", F.lit(depth)), F.least("most", F.lit(2 * depth - 1)))).alias("lines"))
            .withColumn("to", F.col("at") + F.col("lines") - depth).join(ahead, ["doc", "to"]),
            "line-runs",
        )
        interval = ["lines", "rank", "next"]
        firsts = store(
            runs.groupBy(*interval).agg(F.min(F.struct("doc", "at")).alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1"),
            "line-intervals",
        )
        found = runs.join(firsts, interval).where(F.struct("doc", "at") != F.col("original")).select("doc", "first", "last")
        copies = found if copies is None else copies.unionByName(found)
        if suffixes.where((F.col("least") > 0) & (F.col("most") >= 2 * depth)).isEmpty():
            return copies
        longer = suffixes.drop("last").withColumn("to", F.col("at") + depth).join(ahead, ["doc", "to"]).drop("to")
        suffixes = store(ranked(longer, "rank", "next"), "line-suffixes")
        depth *= 2


def delete_repeated_lines(docs: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without later copies of passages, and ``deleted_lines``, the number of lines taken out.

    A passage is a run of whole lines with ``min_words`` words or more in
    total; the copy with the smallest id, then the first in its text, stays.
    Lines without words neither make nor break a passage; inside one they go
    with it. Where copies overlap, as in a line written many times in a row,
    each goes down to its last line, and of the first one stays what comes
    before the second. One row comes out per row with all its columns, but for
    an earlier ``deleted_lines``. Rows that repeat both id and text are the
    same document and are treated alike. A null id sorts first; a null text
    stays null.
    """
    docs = docs.drop("deleted_lines")
    doc = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    copies = later_copies(docs.select(doc.alias("doc"), F.col(text_column).cast("binary").alias("text")), min_words)
    runs = store(copies.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs")), "line-copies")
    text = F.col(f"row.{text_column}")
    lines = F.split(text, "\\n")
    kept = F.filter(lines, lambda line, n: ~F.exists("runs", lambda run: n.between(run["first"], run["last"])))
    return (
        # The copies grow with the corpus, so they are not broadcast at any size.
        docs.select(doc.alias("doc"), F.struct(*docs.columns).alias("row")).join(runs.hint("merge"), "doc", "left")
        .withColumn("kept", F.when(F.col("runs").isNotNull(), kept))
        .select(
            *(F.coalesce(F.array_join("kept", "\n"), text).alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns),
            F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("deleted_lines"),
        )
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that occurred earlier."""
    return delete_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
