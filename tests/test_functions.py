import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keyedjobs.functions.text import comma_fields, field_at, fold_term, n_code_points, signature, tokens
from keyedjobs.sources.landing import clean_line


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("r")).first()["r"]


def test_tokens_split_only_on_five_separators(spark):
    assert one(spark, tokens, " a\tb\fc  ") == ["a", "b", "c"]
    assert one(spark, tokens, "x\ry\nz") == ["x", "y", "z"]
    assert one(spark, tokens, "a\x0bb") == ["a\x0bb"]
    assert one(spark, tokens, "a\xa0b") == ["a\xa0b"]
    assert one(spark, tokens, "a　b") == ["a　b"]
    assert one(spark, tokens, "") == []
    assert one(spark, tokens, None) is None


def test_signature_sorts_code_points(spark):
    assert one(spark, signature, "Tea") == "Tae"
    assert one(spark, signature, "été") == "téé"
    assert one(spark, signature, "no,") == ",no"
    assert one(spark, signature, "\U0001F601\U0001F600") == "\U0001F600\U0001F601"
    assert one(spark, n_code_points, "\U0001F601é") == 3


def test_comma_fields_drop_trailing_empty_fields(spark):
    assert one(spark, comma_fields, "a,b,,") == ["a", "b"]
    assert one(spark, comma_fields, "a,,b") == ["a", "", "b"]
    assert one(spark, comma_fields, ",a") == ["", "a"]
    assert one(spark, comma_fields, "") == [""]
    assert one(spark, comma_fields, ",,") == []
    assert one(spark, comma_fields, '"x,y",z') == ['"x', 'y"', "z"]
    assert one(spark, comma_fields, " 12,a") == [" 12", "a"]


def test_field_at_strict_raises_on_short_row(spark):
    df = spark.createDataFrame([("a",)], "v string")
    with pytest.raises(PySparkException):
        df.select(field_at(comma_fields("v"), 1)).collect()
    assert df.select(field_at(comma_fields("v"), 1, strict=False).alias("r")).first()["r"] is None


def test_clean_line_removes_one_cr_and_first_line_bom(spark):
    rows = [("﻿x\r", 1), ("﻿x\r", 2), ("y\r\r", 3), ("z", 1)]
    df = spark.createDataFrame(rows, "line string, line_no int")
    got = [r[0] for r in df.select(clean_line()).collect()]
    assert got == ["x", "﻿x", "y\r", "z"]


def test_fold_term(spark):
    df = spark.createDataFrame([("(Stop)",), ("ÉTÉ.",), ("été",), ("...",), ("a,b",), ("ﬁne",)], "v string")
    got = [r[0] for r in df.select(fold_term("v")).collect()]
    assert got == ["stop", "été", "été", None, "a,b", "fine"]


def test_checkpoint_root_is_stable(spark):
    from keyedjobs.session import checkpoint_root, fresh_folder

    root = checkpoint_root(spark)
    assert root == checkpoint_root(spark)
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b and a.startswith(root)
