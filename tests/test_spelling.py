import random

from keyedjobs.operators.spelling import suggest_spellings


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))
    differ = [k for k in range(len(a)) if a[k] != b[k]]
    return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]


def test_suggestions_match_a_comparison_of_all_terms(spark):
    """Made-up terms over few letters, so that many are close."""
    chance = random.Random(1)
    terms = {"".join(chance.choice("abé😀") for _ in range(chance.randint(1, 6))): chance.choice([1, 2, 9, 10, 20, 90, 100, 2000]) for _ in range(700)}
    expected = set()
    for term, n in terms.items():
        near = [(-m, other.encode(), other) for other, m in terms.items() if m >= 10 * n and one_edit_apart(term, other)]
        if len(term) >= 4 and near:
            expected.add((term, n, min(near)[2], -min(near)[0]))
    found = suggest_spellings(spark.createDataFrame(list(terms.items()), "term string, n bigint")).collect()
    assert len(found) == len(expected) > 50 and {tuple(row) for row in found} == expected
    assert suggest_spellings(spark.createDataFrame([], "term string, n bigint")).count() == 0


def test_long_terms_get_suggestions(spark):
    long = "".join(chr(97 + k * k % 23) for k in range(20_000))
    terms = [(long, 500), (long[:9000] + long[9001:], 3), (long[:50] + "é" + long[51:], 4), (long[:9000] + long[9002:], 2)]
    found = suggest_spellings(spark.createDataFrame(terms, "term string, n bigint")).collect()
    assert {(row.n, row.n_suggestion) for row in found} == {(3, 500), (4, 500)} and {row.suggestion for row in found} == {long}
