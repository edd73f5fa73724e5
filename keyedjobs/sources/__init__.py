"""Reading delivery manifests, line tables and raw text files; writing text output."""

from keyedjobs.sources.landing import (
    HEADERS,
    Landing,
    clean_line,
    live_files,
    live_lines,
    read_table,
)
from keyedjobs.sources.text_files import read_delimited, read_kv_text, read_lines, sort_by_key, write_kv_text

__all__ = [
    "HEADERS",
    "Landing",
    "clean_line",
    "live_files",
    "live_lines",
    "read_delimited",
    "read_kv_text",
    "read_lines",
    "read_table",
    "sort_by_key",
    "write_kv_text",
]
