"""Write the token ids of a corpus compactly, in the order of the documents, and read them back.

All ids of the corpus are counted first; a canonical Huffman code with lengths
limited for decoding by table is made from the counts. Every document is then a
block of its own, with the bit offset of every 128th id, so that it can be read
alone and from many places at once.

A folder of token files holds two Parquet tables: ``code``, with the code
length of every id that occurs, and ``blocks``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedjobs.llm.common import read_table, text_slices
from keyedjobs.llm.huffman import Code, code_lengths
from keyedjobs.llm.word_ids import BLANKS, byte_classes, byte_runs
from keyedjobs.session import fresh_folder

MAX_KNOWN_IDS = 1 << 24  # ids of runs of text that a Python worker remembers
SPARE_BITS = 4  # code lengths may exceed those of equally long codes by so much


@lru_cache(maxsize=1)
def load_encoder(content: bytes) -> RunEncoder:
    """The encoder, kept with what it remembers for the later tasks of a Python worker."""
    return RunEncoder(content)


class RunEncoder:
    """Token ids of texts for the content of a ``.json`` tokenizer file.

    A text is cut where the tokenizer never joins two sides into one token, and
    every different run between the cuts is encoded once. Tokenizers without
    such places get whole texts.
    """

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_str(content.decode("utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [token["content"] for token in json.loads(content).get("added_tokens", [])]
        # Letters and other signs are cut apart, but for apostrophes, special tokens and bytes beyond ASCII, which go with both.
        letter = lambda b: b < 128 and chr(b).isalpha()
        self.kinds = np.array([1 if letter(b) else 3 if b >= 128 or chr(b) in f"'{''.join(added)}" else 2 for b in range(256)], np.uint8)
        self.kinds[list(BLANKS)] = 0
        apart = lambda text, *runs: self.ids(text) == [n for run in runs for n in self.ids(run)]
        if not apart("Ab.c12d(ab", "Ab", ".", "c", "12", "d", "(", "ab"):
            self.kinds = np.minimum(self.kinds, 1)
        if not apart("Ab \n c", "Ab", "c"):
            self.kinds = np.ones(256, np.uint8)
        self.fold = self.ids("AbZ") == self.ids("abz")
        self.classes = byte_classes(b"", self.fold)
        # Where the first stages leave letters alone, words of plain letters can go straight to the model, which is much faster.
        letters = "abcdefghijklmnopqrstuvwxyz"
        model_ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
        self.plain = self.ids(letters) == model_ids and not any(token.isalpha() for token in added)
        self.forget()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def forget(self) -> None:
        self.runs, self.starts, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.flat = np.empty(0, np.uint32)

    def learn(self, runs: np.ndarray, texts: list[str]) -> None:
        """Remember the ids of new ``runs``, which are sorted."""
        if self.fold:
            texts = [text.lower() if text.isascii() else text for text in texts]
        straight = [self.plain and text.isascii() and text.isalpha() and text.islower() for text in texts]
        others = iter(self.tokenizer.encode_batch_fast([text for text, model in zip(texts, straight) if not model], add_special_tokens=False))
        tokenize = self.tokenizer.model.tokenize
        encoded = [[token.id for token in tokenize(text)] if model else next(others).ids for text, model in zip(texts, straight)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts = self.flat.size + np.cumsum(sizes) - sizes
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())])
        place = np.searchsorted(self.runs, runs)
        self.runs, self.starts, self.sizes = (
            np.insert(old, place, new) for old, new in ((self.runs, runs), (self.starts, starts), (self.sizes, sizes))
        )

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and the number of ids of each."""
        runs, starts, ends, counts, data = byte_runs(texts, self.classes, self.kinds)
        distinct, first, which = np.unique(runs, return_index=True, return_inverse=True)
        if self.flat.size > MAX_KNOWN_IDS:
            self.forget()
        place = np.minimum(np.searchsorted(self.runs, distinct), max(0, self.runs.size - 1))
        new = self.runs[place] != distinct if self.runs.size else np.ones(distinct.size, bool)
        if new.any():
            content = data.tobytes()
            self.learn(distinct[new], [content[starts[k] : ends[k]].decode("utf-8") for k in first[new]])
            place = np.searchsorted(self.runs, distinct)
        sizes = self.sizes[place][which]
        before = np.concatenate([[0], np.cumsum(sizes)])
        text_ends = before[np.cumsum(counts)] + np.arange(1, counts.size + 1)
        ids = np.full(before[-1] + counts.size, end, np.uint32)
        inside = np.ones(ids.size, bool)
        inside[text_ends - 1] = False
        ids[inside] = self.flat[np.repeat(self.starts[place][which] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, np.diff(text_ends, prepend=0)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the token ids of every text, each followed by the id ``end``, to the new folder ``folder``.

    ``tokenizer`` is the path of a ``.json`` tokenizer file, which only the
    driver reads. Documents are written in ascending order of their ids, null
    ids first; rows that share an id stand next to each other. A null text is
    empty and has only the end. Other columns are left out.
    """
    with open(tokenizer, "rb") as file:
        content = file.read()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    n_ids = max(end + 1, load_encoder(content).tokenizer.get_vocab_size())
    number = np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            ids, sizes = load_encoder(content).encode(batch.column("text"), end)
            yield pa.RecordBatch.from_arrays([batch.column("id"), binaries(ids.astype(number), sizes)], ["id", "ids"])

    # Tokenizing costs most, so it is done once. Compressed well, since all ids pass through shared storage.
    path = fresh_folder(docs.sparkSession, "token-ids")
    docs.mapInArrow(tokenize, f"id {id_type}, ids binary").write.option("compression", "zstd").parquet(path)
    tokenized = docs.sparkSession.read.schema(f"id {id_type}, ids binary").parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_ids, np.int64)
        for batch in text_slices(batches, "ids"):
            seen = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), number))
            total[: seen.size] += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["token", "n"])

    # One row for each id that occurs: no more than the tokenizer has.
    counts = tokenized.select("ids").mapInArrow(count, "token int, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    tokens, n = (counts.column(name).to_numpy() for name in ("token", "n"))
    lengths = code_lengths(n, tokens.size.bit_length() + SPARE_BITS)
    table = pa.table({"token": pa.array(tokens, pa.int32()), "bits": pa.array(lengths, pa.int32())})
    docs.sparkSession.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(tokens, lengths)
        for batch in text_slices(batches, "ids", 2 << 20):
            sizes = pc.binary_length(batch.column("ids")).to_numpy().astype(np.int64) // number.itemsize
            words, n_words, checkpoints, n_checkpoints = code.encode(np.frombuffer(b"".join(batch.column("ids").to_pylist()), number), sizes)
            checkpoints = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *n_checkpoints]), pa.int32()), pa.array(checkpoints, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), checkpoints, binaries(words, n_words)], ["id", "n_ids", "checkpoints", "bits"]
            )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = before + np.cumsum([0, *batch.column("n_ids").to_numpy()])
            columns = [pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(ends[:-1], pa.int64()), *batch.columns]
            yield pa.RecordBatch.from_arrays(columns, ["part", "before", *batch.schema.names])
            before = int(ends[-1])

    block = f"id {id_type}, n_ids bigint, checkpoints array<bigint>, bits binary"
    # ``before`` counts the ids before a document in the sorted part of the corpus that one task writes.
    tokenized.mapInArrow(pack, block).orderBy("id").mapInArrow(place, f"part int, before bigint, {block}").write.parquet(f"{folder}/blocks")


def binaries(numbers: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Successive ``sizes`` of numbers as a column of bytes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]) * numbers.itemsize
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), sizes.size, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(numbers.tobytes())])
    return column.cast(pa.binary())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, n_tokens, ids) of every document written to ``folder``.

    ``start`` is the number of ids of all documents before; ``ids`` are
    unsigned 32-bit numbers, the lowest byte first.
    """
    code = spark.read.parquet(f"{folder}/code").toArrow()
    tokens, lengths = (code.column(name).to_numpy() for name in ("token", "bits"))
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each part, which one task has written.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(tokens, lengths)
        for batch in text_slices(batches, "bits", 1 << 20):
            n_ids = batch.column("n_ids").to_numpy()
            checkpoints = [row.values.to_numpy() for row in batch.column("checkpoints")]
            ids = code.decode(list(zip(batch.column("bits").to_pylist(), checkpoints, n_ids))).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("id", "start", "n_ids")), binaries(ids, n_ids)], ["id", "start", "n_tokens", "ids"]
            )

    return placed.select("id", "start", "n_ids", "checkpoints", "bits").mapInArrow(
        unpack, f"id {blocks.schema['id'].dataType.simpleString()}, start bigint, n_tokens bigint, ids binary"
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and describe what the files hold."""
    files = fresh_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, folder, "documents"), tokenizer, files, end=1)
    return read_token_files(spark, files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
