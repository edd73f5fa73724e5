"""Graph algorithms checked against plain-Python versions on the same graph."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyedjobs.operators import graph as G
from keyedjobs.plans import citation_queries as C
from keyedjobs.plans import model_queries as M


@pytest.fixture(scope="module")
def small_graph(spark, data_root):
    base = f"{data_root}/sf0.001"
    return base, [(r.citing, r.cited) for r in C.graph(spark, base).collect()]


def brute_pagerank(arcs, d=0.85):
    nodes = sorted({x for a in arcs for x in a})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    src = np.array([idx[a] for a, _ in arcs])
    dst = np.array([idx[b] for _, b in arcs])
    out = np.bincount(src, minlength=n)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nr = np.full(n, (1 - d) / n + d * r[out == 0].sum() / n)
        np.add.at(nr, dst, d * r[src] / out[src])
        if np.abs(nr - r).max() < 1e-17:
            break
        r = nr
    return dict(zip(nodes, nr))


def test_pagerank_matches_power_iteration(spark, small_graph):
    base, arcs = small_graph
    want = brute_pagerank(arcs)
    got = {r.patent: r.rank for r in C.citation_pagerank(spark, base).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) / want[k] for k in want) < 1e-4
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_stores_no_row_for_each_citation(spark, monkeypatch):
    # Made-up graph: six patents cite six others each, so there are three times as many citations as patents.
    stored = []
    monkeypatch.setattr(G, "store", lambda df, purpose, store=G.store: stored.append(store(df, purpose)) or stored[-1])
    arcs = [(a, b) for a in range(6, 12) for b in range(6)]
    got = {r.patent: r.rank for r in G.pagerank(spark, spark.createDataFrame(arcs, "citing bigint, cited bigint")).collect()}
    assert got == pytest.approx({n: (1.85 if n < 6 else 1) / 17.1 for n in range(12)})
    assert stored and all(df.count() <= 12 for df in stored)


def test_components_match_union_find(spark, small_graph):
    base, arcs = small_graph
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in arcs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.patent: (r.component, r.component_size) for r in C.citation_components(spark, base).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # A path 1-2-...-60 and a separate pair, to exercise many propagation rounds.
    arcs = [(i + 1, i) for i in range(1, 60)] + [(100, 101)]
    g = spark.createDataFrame(arcs, "citing bigint, cited bigint")
    got = {r.patent: (r.component, r.component_size) for r in G.connected_components(spark, g).collect()}
    assert got == {**{i: (1, 60) for i in range(1, 61)}, 100: (100, 2), 101: (100, 2)}


def brute_shared(arcs, group_of, member_of, t):
    groups = defaultdict(set)
    for a in arcs:
        groups[group_of(a)].add(member_of(a))
    counts = defaultdict(int)
    for members in groups.values():
        for x, y in itertools.combinations(sorted(members), 2):
            counts[(x, y)] += 1
    return {k: v for k, v in counts.items() if v >= t}


@pytest.mark.parametrize("heavy_degree", [1, 3, 1000])
def test_shared_neighbour_pairs_any_heavy_threshold(spark, small_graph, heavy_degree):
    _, arcs = small_graph
    g = spark.createDataFrame(arcs, "citing bigint, cited bigint")
    for group, member, t, gi, mi in (("citing", "cited", 2, 0, 1), ("cited", "citing", 3, 1, 0)):
        got = {
            (r.a, r.b): r.n_common
            for r in G.shared_neighbour_pairs(g, group, member, t, heavy_degree).collect()
        }
        assert got == brute_shared(arcs, lambda a: a[gi], lambda a: a[mi], t)


def test_shared_neighbour_pairs_through_hubs_only(spark):
    # Members 1..4 share three hub groups (and nothing else); 5 shares only two.
    rows = [(g, m) for g in (10, 11, 12) for m in (1, 2, 3, 4)] + [(10, 5), (11, 5)] + [(20 + m, m) for m in range(1, 6)]
    g = spark.createDataFrame(rows, "g bigint, m bigint")
    got = {(r.a, r.b): r.n_common for r in G.shared_neighbour_pairs(g, "g", "m", 3, heavy_degree=2).collect()}
    assert got == {(a, b): 3 for a, b in itertools.combinations(range(1, 5), 2)}


def joined_rows(df):
    """Rows that the joins of a query have made once it has run."""
    df.collect()
    todo, total = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            todo += [node.children().apply(i) for i in range(node.children().size())]
            if "Join" in name:
                total += node.metrics().apply("numOutputRows").value()
    return total


def test_coupling_does_not_pair_all_patents_citing_a_well_known_one(spark, monkeypatch):
    # 2 references with 400 citing patents each, of which only two share a third and a fourth.
    arcs = [(1000 + i, 1 + i % 2) for i in range(800)] + [(1000, 2), (1001, 1), (1000, 3), (1001, 3), (1000, 4), (1001, 4)]
    g = spark.createDataFrame(arcs, "citing bigint, cited bigint")
    monkeypatch.setattr(C, "graph", lambda *_: g)
    pairs = C.bibliographic_coupling(spark, "")
    assert joined_rows(pairs) < 5 * len(arcs)
    assert [tuple(r) for r in pairs.collect()] == [(1000, 1001, 4)]


def brute_depth(arcs):
    out = defaultdict(set)
    nodes = set()
    for a, b in arcs:
        out[a].add(b)
        nodes |= {a, b}
    memo, state = {}, {}

    def depth(v):
        if v in memo:
            return memo[v]
        if state.get(v) == "open":
            return None
        state[v] = "open"
        best = 0
        for u in out[v]:
            d = depth(u)
            if d is None:
                best = None
                break
            best = max(best, d + 1)
        state[v] = "done"
        memo[v] = best
        return best

    import sys

    sys.setrecursionlimit(100000)
    return {v: depth(v) for v in nodes}


def test_citation_depth_matches_recursive_definition(spark):
    # A chain with a branch, plus a 2-cycle (9 <-> 10) that 11 depends on.
    arcs = [(2, 1), (3, 2), (4, 3), (4, 1), (5, 1), (9, 10), (10, 9), (11, 9), (11, 1)]
    g = spark.createDataFrame(arcs, "citing bigint, cited bigint")
    got = {r.patent: r.depth for r in G.citation_depth(spark, g).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3, 5: 1, 9: None, 10: None, 11: None}


def test_citation_depth_writes_waiting_patents_once(spark, scratch, monkeypatch):
    # 200 patents cite each other in a ring, while a chain of 6 settles one patent in each round.
    arcs = [(100 + i, 100 + (i + 1) % 200) for i in range(200)] + [(i + 1, i) for i in range(1, 6)]
    monkeypatch.setattr(G, "fresh_folder", lambda _, purpose: f"{scratch}/{purpose}")
    got = {r.patent: r.depth for r in G.citation_depth(spark, spark.createDataFrame(arcs, "citing bigint, cited bigint")).collect()}
    assert got == {i: i - 1 for i in range(1, 7)} | {100 + i: None for i in range(200)}
    # One row for each citing patent, and one for each citation that a round settles.
    assert spark.read.parquet(f"{scratch}/citation-depth/changes/*").count() == 205 + 5


def test_citation_depth_on_table(spark, small_graph):
    base, arcs = small_graph
    want = brute_depth(arcs)
    got = {r.patent: r.depth for r in M.citation_depth(spark, base).collect()}
    assert got == want


def test_link_prediction_beats_chance_on_held_out_arcs(spark, data_root):
    g = C.graph(spark, f"{data_root}/sf0.01")
    assert G.link_prediction_auc(g) > 0.7


def test_link_candidates_are_unseen_two_step_pairs(spark, small_graph):
    base, arcs = small_graph
    linked = set(arcs)
    out = defaultdict(set)
    for a, b in arcs:
        out[a].add(b)
    want = {(a, c) for a in out for b in out[a] for c in out.get(b, ()) if a != c and (a, c) not in linked}
    got = M.citation_link_prediction(spark, base).collect()
    assert {(r.citing, r.cited) for r in got} == want
    assert all(0.0 <= r.score <= 1.0 for r in got)


@pytest.mark.parametrize("heavy_degree", [3, 1])
def test_members_are_paired_by_more_tasks_for_more_edges(spark, monkeypatch, heavy_degree):
    """Groups of one pair each that share it with the next group, and with a heavy group of all members."""
    monkeypatch.setattr(G, "EDGES_PER_TASK", 10)
    for n in (12, 47):
        edges = [(g, m) for g in range(n) for m in (g // 2 * 2, g // 2 * 2 + 1)] + [(-1, m) for m in range(n)]
        found = G.shared_neighbour_pairs(spark.createDataFrame(edges, "g bigint, m bigint"), "g", "m", 2, heavy_degree)
        if heavy_degree == 3:
            assert f", {2 * n // 10 + 1}), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
        shared = {(a, a + 1): (a + 1 < n) * 2 + (a + 1 >= n) + (a + 1 < n) for a in range(0, n, 2)}
        assert {(r.a, r.b): r.n_common for r in found.collect()} == {pair: k for pair, k in shared.items() if k >= 2}
