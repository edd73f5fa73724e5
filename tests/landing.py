"""Build small landing folders (manifest plus line tables) for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

FILE_SCHEMA = (
    "file_id bigint, dataset string, path string, size_bytes bigint, "
    "modified_at timestamp, arrived_at timestamp"
)
LINE_SCHEMA = "line_id bigint, file_id bigint, line_no int, line string"
TABLES = {"text": "text_lines", "amounts": "amount_lines", "profiles": "profile_lines", "citations": "citation_lines"}

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def write_landing(spark: SparkSession, base: str, files: list[tuple], lines: dict[int, list[str | None]]) -> str:
    """files: (file_id, dataset, path, modified_hours, arrived_hours); lines: file_id -> texts."""
    manifest = [
        (fid, ds, path, 100, None if mod is None else at(mod), at(arr)) for fid, ds, path, mod, arr in files
    ]
    spark.createDataFrame(manifest, FILE_SCHEMA).coalesce(1).write.parquet(f"{base}/source_files.parquet")
    dataset_of = {f[0]: f[1] for f in files}
    rows = {t: [] for t in TABLES.values()}
    line_id = 1
    for fid, texts in lines.items():
        for no, text in enumerate(texts, start=1):
            rows[TABLES[dataset_of[fid]]].append((line_id, fid, no, text))
            line_id += 1
    for table, data in rows.items():
        spark.createDataFrame(data, LINE_SCHEMA).coalesce(1).write.parquet(f"{base}/{table}.parquet")
    return base
