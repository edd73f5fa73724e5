"""Approximate queries checked against their exact counterparts and stated error bounds."""

import pytest

from keyedjobs.plans import citation_queries as C
from keyedjobs.plans import text_queries as T


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_words_within_two_percent(spark, base):
    exact = T.word_count_job(spark, base).count()
    est = T.approx_distinct_words(spark, base).first()["n_words_estimate"]
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitters_bounds(spark, base):
    counts = {r.word: r.n for r in T.word_count_job(spark, base).collect()}
    total = sum(counts.values())
    got = {r.word: r.n_estimate for r in T.approx_heavy_hitters(spark, base).collect()}
    assert {w for w, n in counts.items() if n >= 0.005 * total} <= set(got)
    assert all(counts[w] >= 0.9 * 0.005 * total for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.01 * counts[w] for w in got)


def test_in_degree_quantiles_rank_error(spark, base):
    values = sorted(r.n_edges for r in C.in_degree(spark, base).collect())
    m = len(values)
    rows = sorted(tuple(r) for r in C.approx_in_degree_quantiles(spark, base).collect())
    assert [q for q, _ in rows] == [0.5, 0.9, 0.99, 0.999]
    for q, v in rows:
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.001 * m <= q * m <= hi + 0.001 * m
    assert [v for _, v in rows] == sorted(v for _, v in rows)


def test_distinct_citers_within_five_percent(spark, base):
    exact = {r.cited: r.n_citers for r in C.distinct_reverse_citations(spark, base).collect()}
    est = {r.cited: r.n_citers_estimate for r in C.approx_distinct_citers(spark, base).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
