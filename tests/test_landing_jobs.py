"""Compacting deliveries, repairing amounts, and text folders as jobs meet them."""

import glob
import os
from decimal import Decimal

from keyedjobs.operators import deliveries
from keyedjobs.operators.deliveries import compare_redeliveries
from keyedjobs.operators.ingest import repair_amounts
from keyedjobs.sources.landing import Landing
from keyedjobs.sources.text_files import read_lines
from tests.landing import write_landing


def test_amount_lines_with_one_plain_reading_are_repaired(spark):
    """Made-up account lines, each broken in its own way."""
    repaired = {
        ' 012,"Lee, Ann",5': (12, "Lee, Ann", "5.00"), '7,"",-1.50': (7, "", "-1.50"), '  7," x ",1': (7, " x ", "1.00"),
        ' 7,"a"b",1': (7, '"a"b"', "1.00"), ' 7,",1': (7, '"', "1.00"),
    }
    valid = {'7,"Ann",1': (7, '"Ann"', "1.00"), "7,,1": (7, "", "1.00")}
    repaired.pop('7,"",-1.50')  # valid as it stands
    valid['7,"",-1.50'] = (7, '""', "-1.50")
    beyond = ["", " ", "7,Ann", "7,Ann,", "7,Ann,1,", '7,"a","b",1', "\t7,Ann,1", "7 ,Ann,1", "x,Ann,1", "7,Lee, Ann,5", "7,Ann,1.5", "7,Ann,1 "]
    lines = ["id,name,amount", *valid, *repaired, *beyond]
    typed, rest = repair_amounts(spark.createDataFrame([(n, 1, line) for n, line in enumerate(lines)], "line_id int, file_id int, line string"))
    found = {lines[row.line_id]: (row.account_id, row.name, row.amount, row.repaired) for row in typed.collect()}
    expected = {line: (*row[:2], Decimal(row[2]), line in repaired) for line, row in (valid | repaired).items()}
    assert found == expected
    assert sorted(row.line for row in rest.collect()) == sorted(beyond)


def test_text_folders_are_read_at_any_depth(spark, scratch):
    os.makedirs(f"{scratch}/in/day/deep")
    for name, content in {"a.txt": "\ufeffone\r\ntwo\rthree", "day/deep/b.txt": "\ufefffour\n\n", "day/_c.txt": "no", "day/.d": "no", "day/_e=1": "no"}.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(content)
    assert sorted(row.line for row in read_lines(spark, f"{scratch}/in", recursive=True).collect()) == ["", "four", "one", "three", "two"]
    assert sorted(row.line for row in read_lines(spark, f"{scratch}/in").collect()) == ["one", "three", "two"]


def test_redeliveries_are_compared_with_the_one_before(spark, scratch):
    """Made-up deliveries of one path, the last two of them empty."""
    files = [(n, "text", "/in/text/a.txt", 0, n) for n in (1, 2, 3, 4, 5)] + [(6, "text", "/in/text/_b", 0, 1), (7, "text", "/in/text/_b", 0, 2)]
    lines = {1: ["a", "b", "b", None], 2: ["b", "a", "b", "c"], 3: ["b", "a", "b", "c"]}
    landing = Landing(spark, write_landing(spark, f"{scratch}/in", files, lines))
    summary, changed = compare_redeliveries(landing.files, {"text": landing.lines("text")})
    found = {row.file_id: tuple(row[3:]) for row in summary.collect()}
    assert found == {2: (1, 3, 1, 1, False), 3: (2, 4, 0, 0, True), 4: (3, 0, 0, 4, False), 5: (4, 0, 0, 0, True)}
    assert {tuple(row) for row in changed.where("file_id = 2").collect()} == {(2, "c", 0, 1), (2, None, 1, 0)}


def test_reconciliation_takes_more_tasks_for_more_lines(spark, monkeypatch):
    """Made-up file whose lines are a line feed and one letter each."""
    monkeypatch.setattr(deliveries, "LINES_PER_TASK", 10)
    for n in (25, 95):
        files = spark.createDataFrame([("text", 1, 2 * n)], "dataset string, file_id bigint, size_bytes bigint")
        lines = spark.range(1, n + 1).selectExpr("id AS line_id", "1L AS file_id", "int(id) AS line_no", "'x' AS line")
        found = deliveries.reconcile(files, {"text": lines.unionByName(lines.where("line_id = 3"))})
        parts = (n + 1) // 10 + 1
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert f", {parts}), REPARTITION_BY_NUM" in plan
        assert [tuple(row) for row in found.collect()] == [("text", 1, n, 0, 2 * n, 2 * n, "match")]
