"""The landing area: a manifest of file deliveries plus one line table per dataset.

``source_files`` has one row per delivery (file_id, dataset, path, size_bytes,
modified_at, arrived_at). Each dataset's line table (``text_lines``,
``amount_lines``, ``profile_lines``, ``citation_lines``) has one row per line
read (line_id, file_id, line_no, line).

A *live* file is a delivery whose file name does not start with ``_`` or ``.``
(temporary and marker files) and which is the latest arrival of its path
(ties: greatest file_id). *Live lines* are the lines of live files, each
line_id once, with one trailing CR and a leading byte-order mark on the first
line removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The header line of each delimited dataset, compared exactly.
HEADERS = {
    "amounts": "id,name,amount",
    "profiles": "id,city,occupation",
    "citations": '"CITING","CITED"',
}

# Line table of each dataset.
LINE_TABLES = {
    "text": "text_lines",
    "amounts": "amount_lines",
    "profiles": "profile_lines",
    "citations": "citation_lines",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a landing folder, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def file_name(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def is_hidden(path: Column | str) -> Column:
    """True for temporary, in-progress and marker files (``_*`` and ``.*``)."""
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")


def live_files(files: DataFrame, dataset: str | None = None) -> DataFrame:
    """Deliveries that count: visible names, latest arrival of each path."""
    f = files if dataset is None else files.where(F.col("dataset") == dataset)
    latest_first = Window.partitionBy("path").orderBy(
        F.col("arrived_at").desc(), F.col("file_id").desc()
    )
    return (
        f.where(~is_hidden("path"))
        .withColumn("_rank", F.row_number().over(latest_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def first_deliveries(files: DataFrame, dataset: str) -> DataFrame:
    """Visible deliveries of a dataset, each path only at its earliest arrival.

    This is how a file stream sees the landing area: a path is picked up when it
    first appears, and later copies with identical content are ignored.
    """
    earliest_first = Window.partitionBy("path").orderBy(
        F.col("arrived_at").asc(), F.col("file_id").asc()
    )
    return (
        files.where((F.col("dataset") == dataset) & ~is_hidden("path"))
        .withColumn("_rank", F.row_number().over(earliest_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def clean_line(line: Column | str = "line", line_no: Column | str = "line_no") -> Column:
    """Remove one trailing CR, then a byte-order mark at the start of line 1."""
    text = F.col(line) if isinstance(line, str) else line
    number = F.col(line_no) if isinstance(line_no, str) else line_no
    no_cr = F.regexp_replace(text, "\r\\z", "")
    return F.when(number == 1, F.regexp_replace(no_cr, "\\A\ufeff", "")).otherwise(no_cr)


def join_files(lines: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Join line rows to a set of files on file_id.

    Spark chooses the join by the size in bytes of the file list, and splits
    a file that holds a large share of the lines where it has to shuffle.
    """
    return lines.join(files, "file_id", how)


def live_lines(
    lines: DataFrame,
    files: DataFrame,
    dataset: str,
    with_files: tuple[str, ...] = (),
    dedupe: bool = False,
    keep_null: bool = False,
) -> DataFrame:
    """Cleaned lines of the live files of one dataset.

    Returns line_id, file_id, line_no, line plus any file columns named in
    ``with_files`` (for example path, arrived_at). ``dedupe`` removes rows stored
    more than once under one line_id (a shuffle on line_id keeping one row).
    Null lines are dropped unless ``keep_null``.
    """
    live = live_files(files, dataset).select("file_id", *with_files)
    rows = lines.select("line_id", "file_id", "line_no", "line")
    if not keep_null:
        rows = rows.where(F.col("line").isNotNull())
    joined = join_files(rows, live, "inner")
    out = joined.withColumn("line", clean_line())
    out = out.select("line_id", "file_id", "line_no", "line", *with_files)
    return out.dropDuplicates(["line_id"]) if dedupe else out


@dataclass(frozen=True)
class Landing:
    """A landing folder: the manifest and the line tables under ``base_dir``."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def files(self) -> DataFrame:
        return self.table("source_files")

    def lines(self, dataset: str) -> DataFrame:
        return self.table(LINE_TABLES[dataset])

    def live_files(self, dataset: str) -> DataFrame:
        return live_files(self.files, dataset)

    def live_lines(self, dataset: str, with_files: tuple[str, ...] = (), **kw) -> DataFrame:
        # Only the citation table stores some rows twice under one line_id.
        kw.setdefault("dedupe", dataset == "citations")
        return live_lines(self.lines(dataset), self.files, dataset, with_files, **kw)

    def visible_lines(self, dataset: str, with_files: tuple[str, ...] = ()) -> DataFrame:
        """Cleaned lines of all deliveries, also of those that a later delivery of the path replaced."""
        files = self.files.where((F.col("dataset") == dataset) & ~is_hidden("path")).select("file_id", *with_files)
        return join_files(self.lines(dataset).where(F.col("line").isNotNull()), files).withColumn("line", clean_line())

    def content_lines(self, dataset: str, with_files: tuple[str, ...] = ()) -> DataFrame:
        """Live lines of a delimited dataset without its header and empty lines."""
        return self.live_lines(dataset, with_files).where(
            (F.col("line") != HEADERS[dataset]) & (F.col("line") != "")
        )
