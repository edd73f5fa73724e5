"""Find credentials in documents.

One Aho-Corasick pass over a text finds the keywords that every credential with
a fixed marker starts with. A regular expression is then tried only at those
places, and tokens that carry a checksum count only if it is right. Runs of
hexadecimal digits have no keyword; one plain expression finds them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.llm.common import read_table, text_slices

BASE_KINDS = ("assign", "access", "hex")

# Kind, the lower-case keywords it starts with, and its pattern from there on.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CHECKED_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
KIND_ORDER = {kind: n for n, kind in enumerate((*BASE_KINDS, "github", "npm"))}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum62(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits, as GitHub and npm tokens end in."""
    value, digits = zlib.crc32(body.encode("ascii")), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every credential in code points, ordered by start, then kind."""
    found = [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    free = dict.fromkeys(KEYWORDS, 0)  # where the last match of a kind ended
    folded = text.encode("utf-8").lower().decode("utf-8")  # A-Z only, so positions stay
    for last, (kind, length) in automaton.iter(folded):
        start = last - length + 1
        if start < free[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(text, start)
            good = match and len(match[2]) >= 12
        elif kind == "access":
            match = ACCESS.match(text, start)
            good = match and len(match[0]) >= 18
        else:
            match = CHECKED_TOKEN.match(text, start)
            good = match and checksum62(match[1]) == match[2]
        if match:
            free[kind] = match.end()
        if good:
            found.append((start, kind, match.end()))
    found.sort(key=lambda span: (span[0], KIND_ORDER[span[1]]))
    return found


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Credentials of every row: counts, a digest of the base spans, and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive, comma-joined.
    The kinds ``assign`` (a password, secret, token or key being assigned),
    ``access`` (cloud access key ids) and ``hex`` (long hexadecimal runs) make
    up ``base_sha256``; ``github`` and ``npm`` tokens with a valid checksum
    are added to ``spans`` only.

    One row comes out per row, repeated rows and null ids included. A null
    text counts as empty: no spans. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in text_slices(batches, "text"):
            counts, digests, spans = {kind: [] for kind in BASE_KINDS}, [], []
            for text in batch.column("text").to_pylist():
                found = find_spans(text, automaton) if text else []
                base = ",".join(f"{k}:{a}:{b}" for a, k, b in found if k in BASE_KINDS)
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                spans.append(",".join(f"{k}:{a}:{b}" for a, k, b in found))
                for kind in BASE_KINDS:
                    counts[kind].append(sum(k == kind for _, k, _ in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(counts[k], pa.int64()) for k in BASE_KINDS), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        scan, f"id {id_type}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    ).withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(read_table(spark, folder, "documents"))
