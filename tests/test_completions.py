import random

from keyedjobs.operators.completions import complete_terms


def test_completions_match_a_search_of_all_terms(spark):
    """Made-up terms over few letters, so that many share a beginning."""
    chance = random.Random(3)
    terms = {"".join(chance.choice("abé😀") for _ in range(chance.randint(1, 7))): chance.randint(1, 9) for _ in range(600)}
    terms |= {"zz" + "long" * 300 + end: 4 for end in "ab"}
    expected = []
    for prefix in {term[:size] for term in terms for size in range(1, len(term) + 1)}:
        found = sorted(((-n, term.encode(), term) for term, n in terms.items() if term.startswith(prefix)))
        if len(found) > 1:
            expected += [(prefix, rank, term, -n) for rank, (n, _, term) in enumerate(found[:5], start=1)]
    got = complete_terms(spark.createDataFrame(list(terms.items()), "term string, n bigint")).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_no_terms_or_unlike_terms_have_no_completions(spark):
    for terms in ([], [("a", 1), ("b", 2), (None, 3)]):
        assert complete_terms(spark.createDataFrame(terms, "term string, n bigint")).count() == 0
