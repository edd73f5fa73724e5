"""Encode texts into the pieces of a SentencePiece model, and decode them.

An Aho-Corasick automaton over all pieces walks through the text once. At
every position it gives the pieces that end there, by following its output
links, and each of them may improve the best score known for that position.
The best path back from the end is the encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedjobs.llm.common import read_table, text_slices

SPACE = "▁"  # stands for a blank in pieces
LATIN = "0-9A-Za-zÀ-ɏ"
UNKNOWN_PENALTY = 10.0  # how far an unknown character scores below the worst piece
MAX_CACHED = 1_000_000  # stretches of text whose pieces a task remembers


class KnownStretches(dict):
    """Encodings of stretches of text, made on demand; all but long ones are remembered."""

    def __init__(self, best_path: Callable[[str], list[int]]):
        self.best_path = best_path

    def __missing__(self, stretch: str) -> bytes:
        ids = array("i", self.best_path(stretch)).tobytes()
        if len(stretch) <= 40:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[stretch] = ids
        return ids


@lru_cache(maxsize=1)
def load_pieces(content: bytes) -> PieceModel:
    """The model, kept with its cache for the later tasks of a Python worker."""
    return PieceModel(content)


class PieceModel:
    """The pieces of a SentencePiece model file with byte fallback."""

    def __init__(self, content: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(len(model))
        self.texts = [model.id_to_piece(n) for n in ids]
        special = [n for n in ids if model.is_control(n) or model.is_unknown(n) or model.is_unused(n)]
        self.bytes = {int(self.texts[n][3:-1], 16): n for n in ids if model.is_byte(n)}
        usable = set(ids) - set(special) - set(self.bytes.values())
        self.unknown_score = min(model.get_score(n) for n in usable) - UNKNOWN_PENALTY
        self.unknown = model.unk_id()
        self.automaton = ahocorasick.Automaton()
        for n in usable:
            self.automaton.add_word(self.texts[n], (len(self.texts[n]), model.get_score(n), n))
        self.automaton.make_automaton()
        # Where no piece goes on from one kind of character to another, the best path passes through
        # every such place, and the stretches between them can be encoded one by one.
        cuts = ((f"[{LATIN}][^{LATIN}]", f"[^{LATIN}]*[{LATIN}]+|[^{LATIN}]+"), (f"[^{SPACE}]{SPACE}", f"{SPACE}*[^{SPACE}]+|{SPACE}+"), ("(?!)", "(?s).+"))
        self.stretches = next(
            re.compile(stretch) for crossing, stretch in cuts if not any(re.search(crossing, self.texts[n]) for n in usable)
        )
        self.decoded = [b"" if n in special else text.replace(SPACE, " ").encode() for n, text in enumerate(self.texts)]
        for value, n in self.bytes.items():
            self.decoded[n] = bytes([value])
        self.known = KnownStretches(self.best_path)

    def best_path(self, text: str) -> list[int]:
        """Ids of the pieces with the greatest total score; unknown characters become their bytes."""
        worst, unknown = float("-inf"), self.unknown_score
        best, came = [0.0] + [worst] * len(text), [(0, -1)] * (len(text) + 1)
        done = 0  # positions up to here have their best score
        for last, (length, score, piece) in self.automaton.iter(text):
            while done < last:
                if best[done] + unknown > best[done + 1]:
                    best[done + 1], came[done + 1] = best[done] + unknown, (done, -1)
                done += 1
            start, end = last + 1 - length, last + 1
            total = best[start] + score
            if total > best[end] or (total == best[end] and start < came[end][0]):  # of equals, the longer piece
                best[end], came[end] = total, (start, piece)
        for at in range(done, len(text)):
            if best[at] + unknown > best[at + 1]:
                best[at + 1], came[at + 1] = best[at] + unknown, (at, -1)
        path, at = [], len(text)
        while at:
            start, piece = came[at]
            if piece >= 0:
                path.append(piece)
            else:
                path += [self.bytes.get(value, self.unknown) for value in reversed(text[start:at].encode())]
            at = start
        return path[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as 32-bit numbers. A blank is put before it, as the model expects."""
        return b"".join(map(self.known.__getitem__, self.stretches.findall(SPACE + text.replace(" ", SPACE)))) if text else b""

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encode_pieces(docs: DataFrame, model: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, the encoding of the whole text, and ``round_trip``, whether it decodes to the text.

    ``model`` is the path of a model file, which only the driver reads. One
    row comes out per row with all its columns. A null text counts as empty
    and has no pieces.
    """
    with open(model, "rb") as file:
        content = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(content)
        for batch in text_slices(batches, text_column):
            texts = [text or "" for text in batch.column(text_column).to_pylist()]
            encoded = [pieces.encode(text) for text in texts]
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            ids = np.frombuffer(b"".join(encoded), np.int32)
            same = [pieces.decode(ids[a:b]) == text for a, b, text in zip(ends, ends[1:], texts)]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(same)], [*batch.schema.names, "piece_ids", "round_trip"])

    kept = docs.drop("piece_ids", "round_trip")
    added = [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())]
    schema = T.StructType([*kept.schema.fields, *added])
    return kept.mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "round_trip", "piece_ids"
    )
