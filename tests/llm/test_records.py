"""Web archives and tool calls."""

import gzip
import hashlib
import json
import random

from keyedjobs.llm import tool_calls, warc

PAGES = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c", None), (4, "http://d", "é" * 5000), (5, "http://e", "")]


def test_archives_round_trip(spark, scratch):
    warc.write_archives(spark.createDataFrame(PAGES, "page_id bigint, url string, html string"), f"{scratch}/archives")
    got = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(got) == len(PAGES) and not any(r.problem for r in got.values())
    assert (got["urn:page:1"].record_type, got["urn:page:1"].refers_to, got["urn:page:1"].payload_bytes) == ("revisit", "urn:page:2", 8)
    assert bytes(got["urn:page:4"].payload).decode() == "é" * 5000
    assert got["urn:page:3"].refers_to == "urn:page:5" and got["urn:page:5"].record_type == "response"
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_damaged_archives_are_salvaged():
    """The damage is made up for the test."""
    records = [warc.format_record(f"urn:page:{n}", None, b"text %d " % n * 50, None, "2026-01-01T00:00:00Z") for n in range(5)]
    for pack in (gzip.compress, bytes):
        parts = [pack(r) for r in records]
        broken = bytearray(b"".join(parts))
        at = len(parts[0]) + len(parts[1]) + len(parts[2]) // 2
        broken[at : at + 9] = b"#" * 9
        found = list(warc.salvage(bytes(broken[:-30])))
        assert [r["record_id"] for r in found if "record_id" in r] == [f"urn:page:{n}" for n in (0, 1, 3)]
        gaps = [(r["start"], r["stop"]) for r in found if "problem" in r]
        begin = sum(map(len, parts[:2]))
        assert gaps == [(begin, begin + len(parts[2])), (sum(map(len, parts[:4])), len(broken) - 30)]
    assert list(warc.salvage(b"")) == []


def test_untouched_records_survive_any_damage():
    """The damage is made up for the test: bytes changed, cut out or put in at random places."""
    chance = random.Random(7)
    for turn in range(60):
        parts = [
            (gzip.compress if chance.random() < 0.5 else bytes)(warc.format_record(f"urn:page:{n}", None, chance.randbytes(chance.choice([0, 9, 40_000])), None, "2026-01-01T00:00:00Z"))
            for n in range(8)
        ]
        hurt = set(chance.sample(range(8), 3))
        for n in hurt:
            at, size = chance.randrange(len(parts[n])), chance.randint(1, 40)
            parts[n] = parts[n][:at] + chance.randbytes(chance.choice([0, size, 50])) + parts[n][at + size :]
        found = list(warc.salvage(b"".join(parts)))
        assert {f"urn:page:{n}" for n in range(8) if n not in hurt} <= {row.get("record_id") for row in found}, turn
        assert [row["start"] for row in found[1:]] == [row["stop"] for row in found[:-1]] and found[-1]["stop"] == sum(map(len, parts))


def test_digests_of_any_kind():
    record = warc.format_record("urn:page:1", None, b"text", None, "2026-01-01T00:00:00Z")
    own = f"sha1:{warc.digest_of(b'text')}".encode()
    for digest, valid in ((b"sha256:" + hashlib.sha256(b"text").hexdigest().encode(), True), (b"md5:" + b"0" * 32, False), (b"other:x", True)):
        rows = list(warc.salvage(record.replace(own, digest)))
        assert ("record_id" in rows[0]) == valid


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """The chat is made up for the test."""
    calls = spark.createDataFrame(
        [(1, "a", 9, "sum", '{"y": 2, "x": 1}', None), (1, "b", 1, "sum", '{"x": "1", "z": 0}', "a"), (1, "c", 3, "sum", "no json", "b"),
         (1, "c", 3, "sum", "no json", "b"), (1, "d", 4, "other", "{}", "d"), (None, "e", 1, "sum", None, None)],
        "conv_id int, call_id string, turn int, tool string, arguments string, after string",
    )
    results = spark.createDataFrame([(1, "a", 10, "3"), (1, "x", 2, "?"), (1, "b", 2, None)], "conv_id int, call_id string, turn int, content string")
    schemas = {"sum": {"properties": {"x": {"type": "integer"}, "y": {"type": "number"}}, "required": ["x", "y"], "additionalProperties": False}}
    got = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: r.step for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "x": None}
    assert got["a"].record == '{"arguments":{"x":1,"y":2},"id":"a","name":"sum","result":"3"}' and got["a"].problems == []
    assert got["b"].problems == ["missing y", "unknown z", "wrong type of x"]
    assert got["c"].problems == ["call without result", "arguments are not a JSON object"]
    assert got["d"].problems == ["call without result", "builds on itself", "unknown tool"]
    assert got["x"].problems == ["result without call"]
    assert json.loads(got["b"].record)["arguments"]["z"] == 0
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0
