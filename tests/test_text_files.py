"""Raw text files in, key-ordered text out."""

import os

import pytest
from pyspark.errors import PySparkException

from keyedjobs.sources.text_files import read_delimited, read_kv_text, read_lines, sort_by_key, write_kv_text


def test_read_lines_ends_and_hidden_files(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "f.txt"), "wb") as f:
        f.write(b"x\r\ny\rz\n\nw")
    for name in ("_h", ".h", os.path.join("sub", "n")):
        with open(os.path.join(folder, name), "w") as f:
            f.write("skipped\n")
    got = sorted(r.line for r in read_lines(spark, folder).collect())
    assert got == sorted(["x", "y", "z", "", "w"])


def test_read_delimited_drops_trailing_empty_fields_and_header(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as f:
        f.write('SRC,DST\na,b,,\n"x,y",z\n,,\n')
    rows = {r.line: r.fields for r in read_delimited(spark, path, header="SRC,DST").collect()}
    assert rows == {"a,b,,": ["a", "b"], '"x,y",z': ['"x', 'y"', "z"], ",,": []}
    piped = {r.line: r.fields for r in read_delimited(spark, path, sep="|").collect()}
    assert piped["a,b,,"] == ["a,b,,"]


def test_write_kv_text_key_order_and_refuses_existing(spark, scratch):
    df = spark.createDataFrame([("b", 1), ("", 2), ('"K"', 3), ("10", 4), ("9", 5), ("B", 6)], "k string, v int")
    out = os.path.join(scratch, "out")
    write_kv_text(df, out, "k", "v")
    text = "".join(open(os.path.join(out, p)).read() for p in sorted(os.listdir(out)) if p.startswith("part-"))
    assert text.splitlines() == ["\t2", '"K"\t3', "10\t4", "9\t5", "B\t6", "b\t1"]
    assert sorted(tuple(r) for r in read_kv_text(spark, out, "k", "v").collect())[0] == ("", "2")
    with pytest.raises(PySparkException):
        write_kv_text(df, out, "k", "v")


def test_sort_by_key_single_partition(spark):
    df = spark.createDataFrame([("b",), ("a",), ("C",)], "k string")
    one = sort_by_key(df, "k", single_partition=True)
    assert one.rdd.getNumPartitions() == 1
    assert [r.k for r in one.collect()] == ["C", "a", "b"]
