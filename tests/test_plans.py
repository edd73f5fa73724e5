"""Physical plans: pruned scans, no Python in the hot path, results independent of partitioning."""

import pytest

from keyedjobs.plans import account_queries as A
from keyedjobs.plans import citation_queries as C
from keyedjobs.plans import join_queries as J
from keyedjobs.plans import text_queries as T
from tests.landing import write_landing


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [T.word_count_job, T.anagram_count_job, T.anagram_list_job, J.equi_join_job, J.one_to_one_join,
     C.reverse_citations_job, C.in_degree, A.account_totals],
)
def test_core_queries_run_without_python(spark, data_root, query):
    text = plan(query(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in text


def test_line_scan_reads_only_needed_columns(spark, data_root):
    df = T.word_count_job(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:bigint,line_no:int,line:string>" in text
    assert "ReadSchema: struct<file_id:bigint,dataset:string,path:string,arrived_at:timestamp>" in text
    assert "EqualTo(dataset,text)" in text.split("PushedFilters:")[-1]


def test_one_to_one_join_does_not_build_pairs(spark, data_root):
    text = plan(J.one_to_one_join(spark, f"{data_root}/sf0.001"))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


@pytest.mark.parametrize("query", [T.word_count_job, T.anagram_list_job, C.reverse_citations_job, J.paired_keys])
def test_results_do_not_depend_on_partitioning(spark, data_root, query):
    base = f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(map(repr, query(spark, base).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    many = sorted(map(repr, query(spark, base).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == many


@pytest.mark.parametrize("query", [T.word_count_job, T.anagram_list_job, J.equi_join_job, C.reverse_citations_job, C.in_degree])
def test_no_single_partition_exchange(spark, data_root, query):
    assert "SinglePartition" not in plan(query(spark, f"{data_root}/sf0.001"))


def test_anagram_groups_are_compared_by_more_tasks_for_more_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(T, "LINES_PER_TASK", 10)
    for n in (25, 95):
        base = write_landing(spark, f"{scratch}/{n}", [(1, "text", "/landing/text/2026-04-01/a", 0, 1)], {1: ["stop pots"] * n})
        found = T.anagram_groups_across_files(spark, base)
        assert f", {n // 10 + 1}), REPARTITION_BY_NUM" in plan(found)
        assert [tuple(row) for row in found.collect()] == [("opst", 2, 1, 2)]
