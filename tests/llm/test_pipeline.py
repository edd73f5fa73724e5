"""The stages of the corpus pipeline on small made-up documents, with null and repeated ids and an extra column."""

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


def words(start, n):
    return " ".join(f"word{k * k % 9973}" for k in range(start, start + n))


def documents(spark, *rows):
    return spark.createDataFrame([(doc_id, text, "en", "web", len(text or ""), "extra") for doc_id, text in rows], SCHEMA)


def kept(docs):
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row"]
    return sorted(((row.doc_id, row.text) for row in docs.collect()), key=repr)


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(1, words(5000, 40)), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_one_of_each_group_of_copies_stays(spark, folder):
    one, other = words(0, 80), words(300, 80)
    docs = documents(spark, (7, one), (7, one), (3, one), (None, other), (None, other), (5, other), (9, words(600, 80)), (7, words(900, 80)))
    assert kept(P.keep_one_of_near_duplicates(spark, docs, folder)) == sorted(
        [(3, one), (None, other), (9, words(600, 80)), (7, words(900, 80))], key=repr
    )


def test_rows_with_benchmark_passages_go_whatever_their_id(spark, folder):
    leaked = f"{words(0, 30)} {words(5000, 40)} {words(100, 30)}"
    docs = documents(spark, (1, leaked), (1, words(0, 80)), (None, leaked), (None, None), (2, ""))
    assert kept(P.reject_benchmark_passages(spark, docs, folder)) == sorted([(1, words(0, 80)), (None, None), (2, "")], key=repr)


def test_later_copies_of_passages_go(spark, folder):
    passage = "\n".join(words(20 * k, 20) for k in range(4))
    docs = documents(spark, (1, f"first\n{passage}"), (2, f"{passage}\nsecond"), (3, passage), (4, None), (5, ""))
    assert kept(P.delete_repeated_passages(spark, docs, folder)) == sorted([(1, f"first\n{passage}"), (2, "second"), (4, None), (5, "")], key=repr)


def test_poor_texts_go(spark, folder):
    docs = documents(spark, (1, words(0, 80)), (2, "too short"), (3, None), (4, "the same eight words again and again now " * 20))
    assert kept(P.reject_poor_texts(spark, docs, folder)) == [(1, words(0, 80))]


def test_stages_accept_an_empty_table(spark, folder):
    docs = documents(spark, (1, "x")).limit(0)
    for _, stage in P.STAGES:
        assert stage(spark, docs, folder).count() == 0
