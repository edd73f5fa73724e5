"""Exactly-once micro-batch output without overwriting or deleting anything.

A ``foreachBatch`` writer stores each micro-batch under
``<path>/batch_id=<n>/attempt=<random>``. If a batch is replayed after a
failure (the checkpoint had not recorded it), the replay writes a second,
identical attempt next to the first. Readers keep exactly one attempt per
batch, so the result is the same whether or not a batch was replayed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

LINE_SCHEMA = "line_id bigint, file_id bigint, line_no int, line string"


def write_attempt(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt of ``batch_id``."""
    batch.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")


def attempt_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch (optionally transformed) as an attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_attempt(transform(batch) if transform else batch, path, batch_id)

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written under ``path``, one complete attempt per batch, after a ``batch_id`` column.

    Attempts are chosen by their folders, so rows are read where they lie, however large a batch is.
    """
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*/attempt=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers) or []
    attempts = sorted(status.getPath().getParent().toString() for status in found)
    chosen = {attempt.rsplit("/", 1)[0]: attempt for attempt in attempts}
    full = f"{schema}, batch_id bigint, attempt string"
    if chosen:
        rows = spark.read.schema(full).option("basePath", path).parquet(*chosen.values())
    else:
        rows = spark.createDataFrame([], full)
    return rows.select("batch_id", *(name for name in rows.columns if name not in ("batch_id", "attempt")))


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The folder of a complete attempt at the batch stored in ``folder``; None without one."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/attempt=*/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker) or []
    return min((status.getPath().getParent().toString() for status in found), default=None)


def parts_after(n_batches: int) -> list[int]:
    """The last batch of every part in which a ``MergedTable`` holds its first ``n_batches`` batches."""
    parts = []
    while n_batches:
        parts.append(n_batches - 1)
        n_batches &= n_batches - 1
    return parts


class MergedTable:
    """A keyed table kept as the changes of micro-batches, which are merged as they age.

    ``merge`` turns changes into one row for each key. Applying it to merged rows
    again must make no difference to the result: sums or latest rows, for instance.

    Parts grow like the digits of a binary counter. After 6 batches there is one of
    the first 4 and one of the next 2; batch 7 adds one of its own, and batch 8
    merges them all. So a small batch mostly writes only its own changes, each row
    is written again only as often as the number of batches doubles, and a reader
    opens few parts, however many batches there were. Older parts stay in place.

    Batches are numbered from 0 without gaps, as a stream with a checkpoint does.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge

    def _read(self, parts: list[int]) -> DataFrame:
        folders = [finished_attempt(self.spark, f"{self.path}/batch_id={part}") for part in parts]
        if None in folders:
            raise ValueError(f"{self.path} lacks batch {parts[folders.index(None)]}")
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def changes_before(self, batch_id: int) -> DataFrame:
        """Rows of all parts as they were before ``batch_id``: a key may have several, still to be merged."""
        return self._read(parts_after(batch_id))

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write the changes of a batch, merged with the parts that it completes."""
        kept = parts_after(batch_id + 1)
        completed = [part for part in parts_after(batch_id) if part not in kept]
        rows = changes.unionByName(self._read(completed)) if completed else changes
        write_attempt(self.merge(rows), self.path, batch_id)

    def current(self) -> DataFrame:
        """The table after the latest complete batch: one row for each key."""
        folders = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id=*")
        found = folders.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(folders) or []
        batches = sorted((int(status.getPath().getName().split("=")[1]) for status in found), reverse=True)
        last = next((batch for batch in batches if finished_attempt(self.spark, f"{self.path}/batch_id={batch}")), -1)
        return self.merge(self._read(parts_after(last + 1)))


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For an upsert log, the row of the latest batch for each key."""
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*values), F.col("batch_id"))
    return rows.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop (resumable)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
