"""Auditing the delivery manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedjobs.operators.words import tokenize
from keyedjobs.sources.landing import is_hidden
from keyedjobs.storage import store

DAY_MICROS = 24 * 3600 * 1_000_000
# Lines that a task compares at a time, which bounds its memory.
LINES_PER_TASK = 200_000


def delay_micros() -> Column:
    return F.unix_micros("arrived_at") - F.unix_micros("modified_at")


def classify_deliveries(files: DataFrame) -> DataFrame:
    """Add ``hidden`` and ``live`` flags to every delivery row."""
    latest_first = Window.partitionBy("path").orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
    return files.withColumn("hidden", is_hidden("path")).withColumn(
        "live", ~F.col("hidden") & (F.row_number().over(latest_first) == 1)
    )


def source_file_audit(files: DataFrame, max_delay_micros: int = DAY_MICROS) -> DataFrame:
    """Per dataset: deliveries, hidden, live, superseded, late, unknown time, live bytes and time span."""
    c = classify_deliveries(files)
    live = F.col("live")
    return c.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if(F.col("hidden")).alias("n_hidden"),
        F.count_if(live).alias("n_live"),
        F.count_if(~F.col("hidden") & ~live).alias("n_superseded"),
        F.count_if(delay_micros() > max_delay_micros).alias("n_late"),
        F.count_if(F.col("modified_at").isNull()).alias("n_unknown_time"),
        F.sum(F.when(live, F.col("size_bytes"))).alias("live_bytes"),
        F.min(F.when(live, F.col("modified_at"))).alias("first_modified"),
        F.max(F.when(live, F.col("modified_at"))).alias("last_modified"),
    )


def late_deliveries(files: DataFrame, max_delay_micros: int = DAY_MICROS) -> DataFrame:
    """Visible deliveries that arrived more than the allowed delay after being written."""
    return files.where(~is_hidden("path") & (delay_micros() > max_delay_micros)).select(
        "file_id", "dataset", "path",
        F.floor(delay_micros() / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def reconcile(files: DataFrame, lines: dict[str, DataFrame]) -> DataFrame:
    """Compare the manifest with the stored lines of every dataset, in both directions.

    Returns for each (dataset, file_id) on either side: n_lines, n_missing
    (numbers from 1 to the greatest line_no that no line has), found_bytes (of
    the lines, with a line end each), size_bytes from the manifest, and status:
    ``unlisted`` without a manifest row, ``unknown`` without a size, else
    ``short``, ``match`` or ``long``. A line_id stored repeatedly is one line.
    """
    stored = None
    for dataset, table in lines.items():
        size = F.coalesce(F.octet_length("line"), F.lit(0)) + 1
        # Only numbers are moved, not the lines.
        own = table.select(F.lit(dataset).alias("dataset"), "file_id", "line_id", "line_no", size.cast("bigint").alias("size"))
        stored = own if stored is None else stored.unionByName(own)
    # Dealt out by number, so that a large file is spread over tasks, and over more of them the more lines there are.
    number = ["dataset", "file_id", "line_no"]
    parts = sum(table.count() for table in lines.values()) // LINES_PER_TASK + 1
    once = stored.repartition(parts, *number).groupBy(*number, "line_id").agg(F.first("size").alias("size"))
    numbers = once.groupBy(*number).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    found = numbers.groupBy("dataset", "file_id").agg(
        F.sum("n").alias("n_lines"), F.sum("size").alias("found_bytes"),
        (F.greatest(F.max("line_no"), F.lit(0)) - F.count_if(F.col("line_no") > 0)).cast("bigint").alias("n_missing"),
    )
    listed = files.select("dataset", "file_id", F.col("size_bytes").cast("bigint"), F.lit(True).alias("listed"))
    none = F.lit(0).cast("bigint")
    status = (
        F.when(F.col("listed").isNull(), "unlisted").when(F.col("size_bytes").isNull(), "unknown")
        .when(F.col("found_bytes") < F.col("size_bytes"), "short").when(F.col("found_bytes") > F.col("size_bytes"), "long")
        .otherwise("match")
    )
    return (
        found.join(listed, ["dataset", "file_id"], "full")
        .withColumns({name: F.coalesce(name, none) for name in ("n_lines", "n_missing", "found_bytes")})
        .select("dataset", "file_id", "n_lines", "n_missing", "found_bytes", "size_bytes", status.alias("status"))
    )


def utc_day(time: str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.expr(f"date_from_unix_date(cast(floor(unix_seconds({time}) / 86400) as int))")


def lifetimes(files: DataFrame) -> DataFrame:
    """(file_id, day, until): visible deliveries that were live at the end of ``day`` and up to the day before ``until``."""
    in_order = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    later = F.coalesce(F.lead(utc_day("arrived_at")).over(in_order), F.lit("9999-12-31").cast("date"))
    return (
        files.where(~is_hidden("path")).select("file_id", utc_day("arrived_at").alias("day"), later.alias("until"))
        .where(F.col("day") < F.col("until"))
    )


def corpus_by_day(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(day, n_files, n_tokens, n_words) at the end of every day on which a visible delivery arrived.

    ``lines`` holds the lines of all visible deliveries. Files and words come
    and go: each adds to the totals on its first day and takes away from them
    on the day after its last. A word is there as long as any file that has it.
    """
    alive = lifetimes(files)
    counts = store(
        tokenize(lines.dropDuplicates(["line_id"]), keep=("file_id",), positions=False).groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("n")), "file-words"
    )
    held = alive.join(counts.groupBy("file_id").agg(F.sum("n").alias("n_tokens")), "file_id", "left")
    spans = counts.join(alive, "file_id").select("word", "day", "until").distinct()
    before = F.max("until").over(Window.partitionBy("word").orderBy("day", "until").rowsBetween(Window.unboundedPreceding, -1))
    # What a span adds to the days that earlier spans of the word cover.
    words = spans.select("until", F.greatest("day", before).alias("day")).where(F.col("day") < F.col("until"))
    zero = F.lit(0).cast("bigint")
    events = held.select("day", "until", F.lit(1).alias("n_files"), F.coalesce("n_tokens", zero).alias("n_tokens"), zero.alias("n_words")).unionByName(
        words.select("day", "until", zero.alias("n_files"), zero.alias("n_tokens"), F.lit(1).alias("n_words"))
    )
    totals = ["n_files", "n_tokens", "n_words"]
    both = events.select("day", *totals).unionByName(events.select(F.col("until").alias("day"), *((-F.col(name)).alias(name) for name in totals)))
    arrivals = files.where(~is_hidden("path")).select(utc_day("arrived_at").alias("day")).distinct()
    daily = both.groupBy("day").agg(*(F.sum(name).alias(name) for name in totals))
    # One row for each day, so a single task adds them up.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return arrivals.join(daily, "day", "left").select("day", *(F.coalesce(F.sum(name).over(so_far), zero).alias(name) for name in totals))


def compare_redeliveries(files: DataFrame, lines: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """What changed when a path was delivered again, and the texts whose number of lines changed.

    The first table has, for each visible delivery but a path's first, file_id,
    dataset, path, previous_file_id, n_kept, n_added, n_removed and identical,
    which is true if the same lines stand at the same numbers. The second has
    file_id, line, and its number of lines n_before and n_now. Lines are
    compared as stored, null being a text of its own.
    """
    in_order = Window.partitionBy("dataset", "path").orderBy("arrived_at", "file_id")
    compared = (
        files.where(~is_hidden("path") & F.col("dataset").isin(*lines))
        .select("file_id", "dataset", "path", F.lag("file_id").over(in_order).alias("previous_file_id"))
        .where(F.col("previous_file_id").isNotNull())
    )
    sides = compared.select("dataset", "file_id", F.col("file_id").alias("of"), F.lit(1).alias("now"), F.lit(0).alias("before")).unionByName(
        compared.select("dataset", "file_id", F.col("previous_file_id").alias("of"), F.lit(0).alias("now"), F.lit(1).alias("before"))
    )
    stored = None
    for dataset, table in lines.items():
        own = table.dropDuplicates(["line_id"]).select(F.lit(dataset).alias("dataset"), F.col("file_id").alias("of"), "line_no", "line")
        stored = own if stored is None else stored.unionByName(own)
    count = [F.sum("before").alias("n_before"), F.sum("now").alias("n_now")]
    placed = stored.join(sides, ["dataset", "of"]).groupBy("dataset", "file_id", "line_no", "line").agg(*count)
    texts = store(
        placed.groupBy("dataset", "file_id", "line").agg(
            F.sum("n_before").alias("n_before"), F.sum("n_now").alias("n_now"), F.bool_and(F.col("n_before") == F.col("n_now")).alias("in_place")
        ),
        "redelivered-texts",
    )
    before, now, none = F.col("n_before"), F.col("n_now"), F.lit(0).cast("bigint")
    changes = texts.groupBy("dataset", "file_id").agg(
        F.sum(F.least(before, now)).alias("n_kept"), F.sum(F.greatest(now - before, none)).alias("n_added"),
        F.sum(F.greatest(before - now, none)).alias("n_removed"), F.bool_and("in_place").alias("identical"),
    )
    summary = compared.join(changes, ["dataset", "file_id"], "left").select(
        "file_id", "dataset", "path", "previous_file_id", *(F.coalesce(name, none).alias(name) for name in ("n_kept", "n_added", "n_removed")),
        F.coalesce("identical", F.lit(True)).alias("identical"),  # both without lines
    )
    return summary, texts.where(before != now).select("file_id", "line", "n_before", "n_now")
