"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedjobs.storage import store


def running_totals(df: DataFrame, keys: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add the sums of ``totals`` over a row's group up to and including the row.

    Rows of a group, which ``keys`` name, follow the ``order`` columns, nulls
    first; rows equal in these follow each other in any order. Without keys
    all rows are one group. ``F.lit(1)`` as a total numbers the rows.

    A group is spread over many tasks. The table is sorted into parts; each
    part sums its own rows, and adds what earlier parts hold of the group that
    it begins with.
    """
    placed = store(
        df.withColumns(totals).repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()), "running-parts"
    )
    # Only groups that reach into a further part have totals to hand on: one for each part at most.
    sums = placed.groupBy("_part", *keys).agg(*(F.sum(name).alias(name) for name in totals))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = store(
        sums.select("_part", *keys, *(F.sum(name).over(earlier).alias(f"_{name}") for name in totals)).where(F.col(f"_{next(iter(totals))}").isNotNull()),
        "running-offsets",
    ).withColumnsRenamed({name: f"_to_{name}" for name in ["_part", *keys]})
    until = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = F.lit(True)
    for name in ["_part", *keys]:
        same = same & F.col(name).eqNullSafe(F.col(f"_to_{name}"))
    return (
        placed.withColumns({name: F.sum(name).over(until) for name in totals})
        .join(F.broadcast(carried), same, "left")
        .select(*df.columns, *((F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in totals))
    )
