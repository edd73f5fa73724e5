from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from keyedjobs.operators.running import running_totals


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_totals_match_a_plain_sum(spark, keys):
    rows = [(None if n % 7 == 0 else "hot" if n % 3 else f"k{n % 5}", (n * 37) % 1000, n % 11 - 5) for n in range(1000)]
    df = spark.createDataFrame(rows, "k string, at int, v int")
    found = sorted(map(tuple, running_totals(df, keys, ["at"], {"place": F.lit(1), "total": F.col("v")}).collect()), key=lambda r: (r[0] or "", r[1]))
    group = (lambda row: row[0] or "") if keys else (lambda row: "")
    expected = []
    for _, members in groupby(sorted(rows, key=lambda row: (group(row), row[1])), key=group):
        members = list(members)
        expected += [(*row, n, total) for n, (row, total) in enumerate(zip(members, accumulate(row[2] for row in members)), 1)]
    assert found == sorted(expected, key=lambda r: (r[0] or "", r[1]))


def test_a_group_with_most_rows_is_spread_over_tasks(spark):
    df = spark.range(200_000).select(F.lit(1).alias("k"), "id")
    numbered = running_totals(df, ["k"], ["id"], {"place": F.lit(1)})
    assert numbered.where(F.col("place") != F.col("id") + 1).isEmpty()
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_part" in plan
