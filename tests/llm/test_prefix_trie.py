"""Shared openings against a plain trie."""

import hashlib
import re
from collections import defaultdict

import pytest

from keyedjobs.llm import prefix_trie
from keyedjobs.llm.prefix_trie import shared_openings, steps_to_end

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node bigint, id string"


def plain(conversations):
    """The same rows from a dictionary of all openings."""
    members = defaultdict(set)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(key)
    out = []
    for opening, ids in members.items():
        below = [other for other in members if other[: len(opening)] == opening]
        ends = sorted(key for key, turns in conversations.items() if tuple(turns) == opening)
        out.append((
            min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids),
            sum(len(other) == len(opening) + 1 for other in below),
            sum(not any(len(longer) > len(leaf) and longer[: len(leaf)] == leaf for longer in below) for leaf in below),
            sum((len(members[other]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out)


@pytest.mark.parametrize("block_bits", [19, 2])
def test_openings_match_a_plain_trie(spark, monkeypatch, block_bits):
    monkeypatch.setattr(prefix_trie, "BLOCK_BITS", block_bits)
    # Made-up chat turns; many conversations are equal, one is long, two have no turns.
    said = lambda n: ("user" if n % 2 else "assistant", f"made up  text {n}\n" * (n % 3))
    conversations = {key: [said(n) for n in range(key % 3, key % 3 + key % 7)] for key in range(60)}
    conversations |= {key: [said(5), said(5), said(6)] for key in range(100, 160)} | {200: [said(n % 4) for n in range(90)], 201: [], 202: []}
    rows = [(key, None if n == 0 else n, role, text, 0, "clash") for key, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows = [(*row[:2], row[2] or None, row[3] or None, *row[4:]) for row in rows] + [(None, 1, "user", "no conversation", 0, "clash")]
    ids = spark.createDataFrame([(key, "clash") for key in [*conversations, None, 7]], "conv_id bigint, x string")
    found = shared_openings(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert sorted(map(tuple, found.collect())) == plain(conversations)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert shared_openings(none, none).collect() == []


def test_a_list_that_leaves_its_block_at_every_step(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_BITS", 3)
    order = [(n * 37) % 101 for n in range(101)]
    arcs = spark.createDataFrame(list(zip(order, [*order[1:], None])), "arc bigint, to bigint")
    assert dict(map(tuple, steps_to_end(arcs).collect())) == {arc: 100 - n for n, arc in enumerate(order)}
