"""Pseudonyms by which outsiders can join rows without learning whose they are."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pseudonym(value: Column | str, kind: str, secret: str) -> Column:
    """A keyed hash (HMAC-SHA-256, 64 hex digits) of a value's text; null for null.

    Equal texts of one ``kind`` get equal pseudonyms wherever the same secret is
    used; those of different kinds can't be compared. Whoever lacks the secret can't
    find a value by trying all of them. The secret travels to the tasks inside the
    function, not as a literal, which would show up in plans and event logs.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret that is not empty")
    key = hmac.digest(secret.encode(), kind.encode(), hashlib.sha256)

    @F.pandas_udf(T.StringType())
    def keyed_hash(values: pd.Series) -> pd.Series:
        return values.map(lambda text: None if text is None else hmac.digest(key, text.encode(), "sha256").hex())

    return keyed_hash((F.col(value) if isinstance(value, str) else value).cast("string"))
