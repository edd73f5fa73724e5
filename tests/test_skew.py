"""One key holding a third of all rows: results stay exact and aggregation stays partial."""

from collections import Counter

from pyspark.sql import functions as F

from keyedjobs.operators import graph as G
from keyedjobs.operators import joins as J
from keyedjobs.operators import words as W

N = 30_000


def test_hot_word_counts_exactly_with_partial_aggregation(spark):
    # Every third line is the hot word; the rest are spread over 500 words.
    lines = spark.range(N).select(
        F.col("id").alias("line_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("w"), (F.col("id") % 500).cast("string"))).alias("line"),
    )
    counts = W.word_count(W.tokenize(lines, positions=False))
    got = {r.word: r.n for r in counts.collect()}
    want = Counter("hot" if i % 3 == 0 else f"w{i % 500}" for i in range(N))
    assert got == want
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_hot_join_key(spark):
    left = spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit("999999")).otherwise(F.col("id").cast("string")).alias("join_key"),
        F.concat(F.lit("L"), F.col("id").cast("string")).alias("line"),
    )
    right = spark.range(0, N, 7).select(
        F.when(F.col("id") == 0, F.lit("999999")).otherwise(F.col("id").cast("string")).alias("join_key"),
        F.concat(F.lit("R"), F.col("id").cast("string")).alias("line"),
    )
    left_keys = ["999999" if i % 3 == 0 else str(i) for i in range(N)]
    right_keys = ["999999" if i == 0 else str(i) for i in range(0, N, 7)]
    lc, rc = Counter(left_keys), Counter(right_keys)
    assert J.equi_join(left, right).count() == sum(lc[k] * rc[k] for k in lc)
    card = {r.join_key: (r.n_left, r.n_right) for r in J.key_cardinality(left, right).collect()}
    assert card["999999"] == (lc["999999"], 1)
    one = {r.join_key for r in J.one_to_one_join(left, right).collect()}
    assert one == {k for k in lc if lc[k] == 1 and rc[k] == 1}


def test_hot_cited_patent(spark):
    edges = spark.range(N).select(
        F.col("id").cast("string").alias("citing"),
        F.when(F.col("id") % 3 == 0, F.lit("4000217")).otherwise((F.col("id") % 97).cast("string")).alias("cited"),
    )
    lists = {r.cited: r.citing_ids for r in G.reverse_citations(edges).collect()}
    assert len(lists["4000217"]) == N // 3
    assert lists["4000217"] == sorted(str(i) for i in range(0, N, 3))
    deg = {r.cited: (r.n_edges, r.n_citers) for r in G.degrees(edges, "cited", "citing", "n_edges", "n_citers").collect()}
    assert deg["4000217"] == (N // 3, N // 3)


def test_hub_does_not_expand_into_pairs(spark):
    # 3000 citers share the hub; only pairs that also share two light patents qualify.
    rows = [(c, 1) for c in range(3000)] + [(c, 10 + c // 2) for c in range(3000)] + [(c, 5000 + c // 2) for c in range(3000)]
    g = spark.createDataFrame(rows, "citing bigint, cited bigint")
    got = {(r.a, r.b): r.n_common for r in G.shared_neighbour_pairs(g, "cited", "citing", 3, heavy_degree=100).collect()}
    assert got == {(c, c + 1): 3 for c in range(0, 3000, 2)}
