"""Intermediate tables in the shared checkpoint storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyedjobs.session import fresh_folder


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint storage and read it back.

    It cuts the lineage, so a lost executor costs no recomputation, and Spark
    knows the size of the result: it broadcasts it only where it is small, and
    can split a skewed join against it.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
