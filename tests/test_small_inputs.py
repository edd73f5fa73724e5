"""Small hand-built inputs with the odd cases the shipped tables rarely hold."""

import math

from pyspark.sql import functions as F

from keyedjobs.operators import graph as G
from keyedjobs.operators import joins as J
from keyedjobs.operators import words as W


def lines_df(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id bigint, line string")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_keeps_case_and_repeats(spark):
    toks = W.tokenize(lines_df(spark, ["stop pots stop", "tops Stop  night", "thing\tlone lone", None, "   "]))
    got = as_dict(W.word_count(toks), "word", "n")
    assert got == {"Stop": 1, "lone": 2, "night": 1, "pots": 1, "stop": 2, "thing": 1, "tops": 1}


def test_anagram_groups_span_lines_and_ignore_repeats(spark):
    toks = W.tokenize(lines_df(spark, ["stop pots stop", "tops Stop  night", "thing\tlone lone"]))
    vocab = W.with_signature(W.distinct_words(toks))
    assert as_dict(W.anagram_counts(vocab), "signature", "n_words") == {"ghint": 2, "opst": 3}
    lists = as_dict(W.anagram_lists(vocab), "signature", "words")
    assert lists == {"ghint": ["night", "thing"], "opst": ["pots", "stop", "tops"]}


def test_split_commas_rule(spark):
    vocab = W.with_signature(W.distinct_words(W.tokenize(lines_df(spark, ["a,b no, on,"]))))
    assert as_dict(W.anagram_counts(vocab), "signature", "n_words") == {",no": 2}
    assert as_dict(W.anagram_piece_counts(vocab), "signature", "n_pieces") == {",no": 2, ",ab": 2}


def test_anagram_pairs_are_unordered_and_distinct(spark):
    vocab = W.with_signature(W.distinct_words(W.tokenize(lines_df(spark, ["stop pots tops stop", "x"]))))
    pairs = sorted(tuple(r) for r in W.anagram_pairs(vocab).select("word_a", "word_b").collect())
    assert pairs == [("pots", "stop"), ("pots", "tops"), ("stop", "tops")]


def keyed(spark, rows, index):
    return J.key_by_field(spark.createDataFrame([(r,) for r in rows], "line string"), index)


def test_joins_on_exact_key_text(spark):
    left = keyed(spark, ["k1,a", "k2,b", "k2,c", "k3,d", "k3,e", "k5,f", "01,g"], 0)
    right = keyed(spark, ["p,k1", "q,k2", "r,k4", "s,k4", "t,1"], 1)
    joined = sorted(r["join_key"] for r in J.equi_join(left, right).collect())
    assert joined == ["k1", "k2", "k2"]
    assert [r["join_key"] for r in J.one_to_one_join(left, right).collect()] == ["k1"]
    card = J.key_cardinality(left, right)
    paired = sorted(tuple(r) for r in J.paired_keys(card).collect())
    assert paired == [("k1", 1, 1), ("k3", 2, 0), ("k4", 0, 2)]
    unmatched = sorted(tuple(r) for r in J.unmatched_keys(card).collect())
    assert unmatched == [("01", "left", 1), ("1", "right", 1), ("k3", "left", 2), ("k4", "right", 2), ("k5", "left", 1)]
    assert card.select(F.sum("n_pairs")).first()[0] == 3


def test_reverse_citations_keep_repeats_and_header_rule(spark):
    lines = lines_df(spark, ["SRC,DST", "9,100", "10,100", "10,100", "7,20,extra", "5", ""])
    edges = G.text_edges(lines, header="SRC,DST")
    got = as_dict(G.adjacency(edges, "cited", "citing", "citing_ids"), "cited", "citing_ids")
    assert got == {"100": ["10", "10", "9"], "20": ["7"]}
    kept = as_dict(G.adjacency(G.text_edges(lines, header="none"), "cited", "citing", "citing_ids"), "cited", "citing_ids")
    assert kept["DST"] == ["SRC"]


def test_line_level_operators(spark):
    lines = lines_df(spark, ["stop pots stop", "tops Stop  night", "thing\tlone lone", "a,b no, on,"])
    counts = as_dict(W.anagram_count(lines), "signature", "n_words")
    assert counts == {"ghint": 2, "opst": 3, ",no": 2}
    assert as_dict(W.anagram_count(lines, split_commas=True), "signature", "n_pieces")[",ab"] == 2
    assert as_dict(W.anagram_list(lines), "signature", "words")["opst"] == ["pots", "stop", "tops"]
    sized = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, n int")
    assert sorted(r.k for r in W.filter_groups(sized, "n", 2, 2).collect()) == ["b"]
    members = spark.createDataFrame([("s", "x"), ("s", "x"), ("s", "y")], "k string, v string")
    assert W.distinct_members(members, "k", "v").count() == 2


def test_reverse_edges_and_citations(spark):
    edges = spark.createDataFrame([("9", "100"), ("10", "100"), ("10", "100"), ("7", "7"), (None, "5")], "citing string, cited string")
    assert G.reverse_edges(edges).count() == 5
    got = as_dict(G.reverse_citations(edges), "cited", "citing_ids")
    assert got == {"100": ["10", "10", "9"], "7": ["7"]}


def test_quarantine_reasons(spark):
    from keyedjobs.operators.ingest import quarantine_reason

    # Made-up rejected amount lines, one per rule.
    rows = ["", "12", "12,a", '12,"Lee, Ann",5', " 12,a,5", "0x1,a,5", "12,a,", "12,a,n/a", "12,a,5,"]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [r[0] for r in df.select(quarantine_reason("amounts")).collect()]
    assert got == [
        "blank", "one field", "too few fields", "too many fields", "space before id",
        "bad id", "empty amount", "bad amount", "too many fields",
    ]
    cites = spark.createDataFrame([("5",), ("1,2,3",), ('"1","2"',), ("1,?",)], "line string")
    got = [r[0] for r in cites.select(quarantine_reason("citations")).collect()]
    assert got == ["one field", "too many fields", "bad id", "bad cited number"]


def test_profile_history_keeps_changes_only(spark):
    import datetime as dt

    from keyedjobs.operators import accounts as A

    t = [dt.datetime(2026, 4, 1, h) for h in range(5)]
    # Made-up profile rows: account 7 moves, repeats a state, then changes job.
    rows = [
        (7, "Oslo", "baker", 1, t[0]), (7, "Rome", "baker", 2, t[1]), (7, "Rome", "baker", 3, t[2]),
        (7, "Rome", "cook", 4, t[3]), (8, "Lima", "", 5, t[0]), (8, "Nice", "poet", 6, t[0]),
    ]
    df = spark.createDataFrame(rows, "account_id bigint, city string, occupation string, line_id bigint, arrived_at timestamp")
    got = sorted(tuple(r) for r in A.profile_history(df).collect())
    assert got == [
        (7, "Oslo", "baker", t[0], t[1], 1), (7, "Rome", "baker", t[1], t[3], 2),
        (7, "Rome", "cook", t[3], None, 4), (8, "Nice", "poet", t[0], None, 6),
    ]
    current = {r.account_id: (r.city, r.occupation) for r in A.current_profiles(df).collect()}
    assert current == {7: ("Rome", "cook"), 8: ("Nice", "poet")}


def test_citation_lag(spark):
    g = spark.createDataFrame([(100, 90), (100, 40), (100, 120), (50, 10)], "citing bigint, cited bigint")
    got = {r.citing: (r.n_cited, r.min_gap, r.max_gap, r.median_gap) for r in G.citation_lag(g).collect()}
    assert got == {100: (3, -20, 60, 10), 50: (1, 40, 40, 40)}


def test_associations_of_months_and_terms(spark):
    """Made-up counts: one word marks a month, the others are spread evenly."""
    counts = [("2026-01", "snow", 40), ("2026-01", "the", 100), ("2026-02", "the", 100), ("2026-02", "snow", 1)]
    found = W.associations(spark.createDataFrame(counts, "month string, term string, n bigint"), "month", "term").collect()
    cells = [(40, 140, 41), (100, 140, 200), (1, 101, 41), (100, 101, 200)]
    score = 2 * sum(n * math.log(n * 241 / (row * column)) for n, row, column in cells)
    assert sorted((r.month, r.term, r.n_month, r.n_term) for r in found) == [("2026-01", "snow", 140, 41), ("2026-02", "the", 101, 200)]
    assert all(abs(r.score - score) < 1e-9 for r in found)
