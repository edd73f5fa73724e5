"""Laws that tie the queries to each other, on the medium scale and the odd copy."""

import pytest
from pyspark.sql import functions as F

from keyedjobs.plans import citation_queries as C
from keyedjobs.plans import join_queries as J
from keyedjobs.plans import text_queries as T


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_word_counts_sum_to_token_count(spark, base):
    total = T.word_count_job(spark, base).select(F.sum("n")).first()[0]
    assert total == T.tokenize_lines(spark, base).count()
    summary = T.corpus_summary(spark, base).first()
    assert summary.n_tokens == total
    assert summary.n_words == T.word_count_job(spark, base).count()


def test_anagram_count_equals_list_sizes(spark, base):
    counts = {r.signature: r.n_words for r in T.anagram_count_job(spark, base).collect()}
    lists = {r.signature: len(r.words) for r in T.anagram_list_job(spark, base).collect()}
    assert counts == lists


def test_exploded_adjacency_gives_back_the_edge_bag(spark, base):
    lists = C.reverse_citations_job(spark, base).select("cited", F.explode("citing_ids").alias("citing"))
    forward = C.forward_citations(spark, base).select("citing", F.explode("cited_ids").alias("cited"))
    edges = C.edges(spark, base).select("citing", "cited")
    bag = sorted(map(tuple, edges.select("cited", "citing").collect()))
    assert sorted(map(tuple, lists.collect())) == bag
    assert sorted(map(tuple, forward.select("cited", "citing").collect())) == bag


def test_one_to_one_join_within_equi_join_and_paired_keys(spark, base):
    one = {tuple(r) for r in J.one_to_one_join(spark, base).collect()}
    full = {tuple(r) for r in J.equi_join_job(spark, base).collect()}
    assert one <= full
    ones = {r.join_key for r in J.paired_keys(spark, base).where("n_left = 1 AND n_right = 1").collect()}
    assert {k for k, _, _ in one} == ones
    pairs = J.join_key_cardinality(spark, base).select(F.sum("n_pairs")).first()[0]
    assert pairs == J.equi_join_job(spark, base).count()


def test_open_profile_states_equal_current_profiles(spark, base):
    from keyedjobs.plans import account_queries as A

    history = A.profile_history(spark, base).where(F.col("valid_to").isNull())
    current = A.profile_upsert_merge(spark, base)
    # A state keeps the line that began it, the current profile that of its latest delivery.
    both = history.join(current, ["account_id"], "full").select(
        history.city.eqNullSafe(current.city) & history.occupation.eqNullSafe(current.occupation) & (F.col("valid_from") <= F.col("updated_at"))
    )
    assert both.count() == current.count() == history.count() and all(row[0] for row in both.collect())


def test_late_words_account_for_the_windowed_gap(spark, data_root):
    from keyedjobs.streaming import queries as S

    base = f"{data_root}/sf0.01"
    streamed = {r.word: r.n for r in S.streaming_word_count(spark, base).collect()}
    windowed = {}
    for r in S.windowed_word_count(spark, base).collect():
        windowed[r.word] = windowed.get(r.word, 0) + r.n
    late = {r.word: (r.n_late, r.n_total) for r in S.late_word_impact(spark, base).collect()}
    for word, (n_late, n_total) in late.items():
        assert n_total == streamed[word]
        assert windowed.get(word, 0) + n_late <= n_total
    # Without files of unknown write time the gap is exactly the late count.
    gap = sum(streamed.values()) - sum(windowed.values())
    assert sum(n for n, _ in late.values()) <= gap
