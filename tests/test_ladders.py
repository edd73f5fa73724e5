import random
from collections import Counter

from keyedjobs.operators.ladders import word_ladders
from keyedjobs.operators.words import with_signature


def longest_ladders(words):
    """Compare every word with every word one letter shorter."""
    longest = {}
    for word in sorted(words, key=len):
        below = [longest[other] for other in words if len(other) == len(word) - 1 and not Counter(other) - Counter(word)]
        longest[word] = 1 + max(below, default=0)
    return {word: n for word, n in longest.items() if n > 1}


def ladders(spark, words):
    rows = word_ladders(with_signature(spark.createDataFrame([(word,) for word in words], "word string"))).collect()
    for row in rows:
        assert row.ladder[-1] == row.word and len(row.ladder) == row.n_words and set(row.ladder) <= set(words)
        for shorter, longer in zip(row.ladder, row.ladder[1:]):
            assert len(longer) == len(shorter) + 1 and not Counter(shorter) - Counter(longer)
    assert len({row.word for row in rows}) == len(rows)
    return {row.word: row.n_words for row in rows}


def test_ladders_match_a_comparison_of_all_words(spark):
    """Made-up words over few letters, so that many grow out of others."""
    chance = random.Random(5)
    words = {"".join(chance.choice("abcdeé,😀") for _ in range(chance.randint(1, 7))) for _ in range(400)}
    expected = longest_ladders(words)
    assert ladders(spark, words) == expected and max(expected.values()) >= 5


def test_long_words_and_no_words(spark):
    long = "".join(chr(97 + k * k % 23) for k in range(5000))
    assert ladders(spark, {long, long[::-1] + "z", "é" + long + "z", "a"}) == {long[::-1] + "z": 2, "é" + long + "z": 3}
    assert ladders(spark, set()) == {}
