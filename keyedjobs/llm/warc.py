"""Write web archives (WARC) and read them back, also where they are damaged.

An archive is a series of gzip members, one per record. The reader checks each
record; where a check fails it searches for the next place at which a valid
record begins, goes on from there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.llm.common import read_table, text_slices
from keyedjobs.session import fresh_folder
from keyedjobs.storage import store

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
PIECE = 16 << 10  # bytes given to the decompressor at a time
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's text writer ends every row with a separator; an empty member between records changes nothing.
EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")
RECORD_SCHEMA = """file string, start bigint, stop bigint, problem string, record_type string, record_id string,
    uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"""


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def is_digest_of(stated: str, payload: bytes) -> bool:
    """Whether a digest such as ``sha1:...``, in base32 or hexadecimal digits, fits; unknown algorithms are taken on trust."""
    name, _, value = stated.rpartition(":")
    try:
        own = hashlib.new(name.lower().replace("-", "") or "sha1", payload).digest()
    except (ValueError, TypeError):
        return True
    return value.upper().rstrip("=") in (base64.b32encode(own).decode().rstrip("="), own.hex().upper())


def format_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to`` that leaves its payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(uri or record_id, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"),
        *([("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)] if refers_to else []),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write one record per page into archives below the new folder ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is written whole and the others as revisits of it.
    A null html is an empty payload. Every row gives a record, repeated rows
    too; ids must not be null, since they name the records.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    keyed = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha1("payload")
    )
    copied = store(
        keyed.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
        .agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "kept"),
        "archive-copies",
    )
    marked = keyed.join(copied, "digest", "left").select(
        F.concat(F.lit("urn:page:"), F.col("id")).alias("id"), "url", "payload",
        F.when(F.col("kept") != F.col("id"), F.concat(F.lit("urn:page:"), F.col("kept"))).alias("refers_to"),
    )
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "payload"):
            columns = (batch.column(name).to_pylist() for name in ("id", "url", "payload", "refers_to"))
            members = [gzip.compress(format_record(*row, date), mtime=0) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    # The text writer puts the bytes of a string out as they are.
    marked.mapInArrow(records, "member binary").select(F.col("member").cast("string")).write.option(
        "lineSep", EMPTY_MEMBER
    ).option("encoding", "ISO-8859-1").text(folder)


def parse_record(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record at ``start`` and where it ends; ValueError if it breaks a rule."""
    if not VERSION.match(data, start):
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", start)
    if head_end < 0:
        raise ValueError("header without end")
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not re.fullmatch("[0-9]+", fields.get("content-length", "")):
        raise ValueError("no content length")
    end = head_end + 4 + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record longer or shorter than stated")
    block = data[head_end + 4 : end]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:[ \t]*([0-9]+)", http)
        size = int(stated[1]) if stated and fields.get("warc-type") == "revisit" else len(payload)
    digest = fields.get("warc-payload-digest", "")
    if digest and fields.get("warc-type") != "revisit" and not is_digest_of(digest, payload):
        raise ValueError("payload does not match its digest")
    name = lambda key: fields[key].strip("<>") if key in fields else None
    return {
        "record_type": fields.get("warc-type"), "record_id": name("warc-record-id"), "uri": fields.get("warc-target-uri"),
        "refers_to": name("warc-refers-to"), "payload_digest": digest.removeprefix("sha1:") or None, "payload_bytes": size, "payload": payload,
    }, end + 4


def parse_member(data: bytes, start: int) -> tuple[list[dict], int]:
    """The records of the gzip member at ``start`` and where it ends; ValueError if it is damaged."""
    stream, parts, end = zlib.decompressobj(wbits=31), [], start
    while not stream.eof:  # in small pieces, since what follows the member is copied
        if end >= len(data):
            raise ValueError("gzip member without end")
        try:
            parts.append(stream.decompress(data[end : end + PIECE]))
        except zlib.error as e:
            raise ValueError(f"gzip member: {e}") from None
        end = min(end + PIECE, len(data))
    content, records, at = b"".join(parts), [], 0
    while at < len(content):
        record, at = parse_record(content, at)
        records.append(record)
    return records, end - len(stream.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, and the byte ranges between them with the ``problem`` found there."""
    at, gap, problem = 0, None, None
    member = version = -1  # where the next ones begin, once looked for
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                records, end = parse_member(data, at)
            else:
                record, end = parse_record(data, at)
                records = [record]
        except ValueError as e:
            if gap is None:
                gap, problem = at, str(e)
            if member <= at:
                member = data.find(MEMBER, at + 1) % (len(data) + 1)
            if version <= at:
                found = VERSION.search(data, at + 1)
                version = found.start() if found else len(data)
            at = min(member, version)
            continue
        if gap is not None:
            yield {"start": gap, "stop": at, "problem": problem}
            gap = None
        yield from ({"start": at, "stop": end} | record for record in records)
        at = end
    if gap is not None:
        yield {"start": gap, "stop": len(data), "problem": problem}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder``, compressed by record or not at all, and quarantined byte gaps.

    A row with a ``problem`` is a gap of the file's bytes ``start`` to
    ``stop``; all others are valid records. One task reads a file, so an
    archive must fit into the memory of a task.
    """
    schema = pa.schema([
        (name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
        for name, kind in (column.split() for column in RECORD_SCHEMA.split(","))
    ])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"file": path.as_py()} | row)
                    size += len(row.get("payload", b""))
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives and list the records that these hold."""
    archives = fresh_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    number = lambda name: F.regexp_extract(name, "^urn:page:(-?[0-9]+)$", 1).cast("bigint")
    return read_archives(spark, archives).where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
