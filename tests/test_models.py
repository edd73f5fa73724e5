"""Learned outputs: shapes, coverage and the behaviour they promise."""

from pyspark.sql import functions as F

from keyedjobs.operators import models as M
from keyedjobs.plans import model_queries as Q
from keyedjobs.plans import text_queries as T


def test_word_vectors_cover_frequent_words(spark, data_root):
    base = f"{data_root}/sf0.001"
    vectors = Q.word_embeddings(spark, base)
    frequent = {r.word for r in T.word_count_job(spark, base).where(F.col("n") >= 5).collect()}
    got = vectors.collect()
    assert {r.word for r in got} == frequent
    assert all(len(r.vector) == 32 for r in got)


def test_words_used_alike_have_like_vectors(spark):
    """Made-up lines: two fruits share their neighbours, two tools share others, and one word stands alone."""
    lines = [[w, *near] for w in ("apple", "pear") for near in (["ripe", "sweet", "tree"], ["eat", "peel", "sweet"])] * 5
    lines += [[w, *near] for w in ("saw", "file") for near in (["steel", "sharp", "bench"], ["cut", "sharp", "grip"])] * 5 + [["alone"]] * 5 + [[]]
    rows = spark.createDataFrame([(line,) for line in lines], "tokens array<string>")
    counts = rows.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("word").alias("n"))
    vectors = {row.word: row.vector for row in M.word_vectors(rows, counts, vector_size=100).collect()}
    alike = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b]))
    assert min(alike("apple", "pear"), alike("saw", "file")) > 0.8 > 0.4 > max(alike("apple", "saw"), alike("pear", "file"))
    assert set(vectors["alone"]) == {0.0} and abs(alike("apple", "apple") - 1) < 1e-9
    assert M.word_vectors(rows.limit(0), counts.limit(0)).count() == 0


def test_identical_files_share_a_topic(spark):
    # Made-up word counts: files 1 and 2 have the same words, 3 and 4 others.
    rows = [(f, w, 3) for f in (1, 2) for w in ("apple", "pear", "plum")]
    rows += [(f, w, 2) for f in (3, 4) for w in ("bolt", "nut", "gear")]
    counts = spark.createDataFrame(rows, "file_id bigint, word string, n bigint")
    topics = {r.file_id: r.topic for r in M.file_topics(counts, n_topics=2).collect()}
    assert topics[1] == topics[2] and topics[3] == topics[4] and topics[1] != topics[3]


def test_files_that_differ_in_rare_words_have_different_topics(spark):
    common = [(f, f"common{w}", 1) for f in range(1, 5) for w in range(2000)]
    rare = [(f, f"{'x' if f < 3 else 'y'}{w}", 1) for f in range(1, 5) for w in range(5)]
    counts = spark.createDataFrame(common + rare, "file_id int, word string, n bigint")
    topics = {r.file_id: r.topic for r in M.file_topics(counts, n_topics=2).collect()}
    assert topics[1] == topics[2] and topics[3] == topics[4] and topics[1] != topics[3]


def test_every_live_text_file_with_tokens_gets_a_topic(spark, data_root):
    base = f"{data_root}/sf0.001"
    with_tokens = {r.file_id for r in T.word_count_by_file(spark, base).select("file_id").distinct().collect()}
    assert {r.file_id for r in Q.file_topic_clusters(spark, base).collect()} == with_tokens
