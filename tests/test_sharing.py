import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from keyedjobs.operators.sharing import pseudonym
from keyedjobs.plans import account_queries as A

SECRET = "made-up secret of this test"


def test_pseudonyms_are_keyed_and_kept_out_of_plans(spark):
    table = spark.createDataFrame([("123", "a"), ("123", ""), (None, None)], "id string, name string")
    hashed = table.select(pseudonym("id", "account", SECRET), pseudonym("id", "name", SECRET), pseudonym("name", "name", SECRET))
    key = hmac.digest(SECRET.encode(), b"account", hashlib.sha256)
    first, second, missing = hashed.collect()
    assert first[0] == second[0] == hmac.new(key, b"123", "sha256").hexdigest() != first[1]
    assert first[2] != second[2] is not None and tuple(missing) == (None, None, None)
    plan = hashed._jdf.queryExecution().toString()
    assert SECRET not in plan and key.hex() not in plan
    with pytest.raises(ValueError):
        pseudonym("id", "account", "")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shared_tables_join_like_the_originals(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    shared = A.shareable_tables(spark, base, SECRET)
    amounts, profiles = shared.where("dataset = 'amounts'"), shared.where("dataset = 'profiles'")
    pairs = amounts.select("account_key", F.col("line_id").alias("amount_line_id")).join(
        profiles.select("account_key", F.col("line_id").alias("profile_line_id")), "account_key"
    ).select("amount_line_id", "profile_line_id")
    expected = A.numeric_key_join(spark, base).select("amount_line_id", "profile_line_id")
    assert pairs.count() == expected.count() > 0 and pairs.exceptAll(expected).isEmpty()
    named = A.amount_ingest(spark, base).join(amounts, ["line_id", "amount"])
    assert named.count() == amounts.count()
    assert named.select("name").distinct().count() == named.select("name_key").distinct().count() == named.select("name", "name_key").distinct().count()
    assert A.shareable_tables(spark, base, SECRET).exceptAll(shared).isEmpty()
