"""Command line for the streaming and incremental jobs.

Each run processes everything that has arrived since the previous run with
the same checkpoint folder, then stops, so the jobs can be scheduled (or run
continuously by calling them in a loop). Line folders hold the delivered line
files of one dataset as Parquet (any sub-folder layout; pass a glob).

    python -m keyedjobs.streaming.cli word_count LINES MANIFEST OUT CHECKPOINT
    python -m keyedjobs.streaming.cli windowed_word_count LINES MANIFEST OUT CHECKPOINT
    python -m keyedjobs.streaming.cli reverse_citations LINES MANIFEST OUT CHECKPOINT
    python -m keyedjobs.streaming.cli citation_dedup LINES MANIFEST OUT CHECKPOINT
    python -m keyedjobs.streaming.cli overdraft_alerts LINES MANIFEST OUT CHECKPOINT
    python -m keyedjobs.streaming.cli amount_enrichment AMOUNT_LINES PROFILE_LINES MANIFEST OUT CHECKPOINT
    python -m keyedjobs.streaming.cli incremental DATASET LANDING MANIFEST_GLOB STATE CHECKPOINT

``MANIFEST`` is the delivery manifest table (source_files). For the
incremental jobs ``MANIFEST_GLOB`` is read as a stream of manifest files and
``LANDING`` holds the line tables; DATASET is ``text``, ``citations`` or
``profiles``.
"""

from __future__ import annotations

import argparse
import sys

from keyedjobs.session import build_session
from keyedjobs.sources.landing import read_table
from keyedjobs.streaming import incremental as I
from keyedjobs.streaming import jobs as S
from keyedjobs.streaming.batches import LINE_SCHEMA

SINGLE_STREAM = {
    "word_count": S.run_word_count,
    "windowed_word_count": S.run_windowed_word_count,
    "reverse_citations": S.run_reverse_citations,
    "citation_dedup": S.run_citation_dedup,
    "overdraft_alerts": S.run_overdraft_alerts,
}
MERGES = {"text": I.word_count_merge, "citations": I.reverse_citations_merge, "profiles": I.profile_merge}
LINE_TABLE = {"text": "text_lines", "citations": "citation_lines", "profiles": "profile_lines"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyedjobs-streaming", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in SINGLE_STREAM:
        p = sub.add_parser(name)
        for arg in ("lines", "manifest", "out", "checkpoint"):
            p.add_argument(arg)
    p = sub.add_parser("amount_enrichment")
    for arg in ("amount_lines", "profile_lines", "manifest", "out", "checkpoint"):
        p.add_argument(arg)
    p = sub.add_parser("incremental")
    p.add_argument("dataset", choices=sorted(MERGES))
    for arg in ("landing", "manifest_glob", "state", "checkpoint"):
        p.add_argument(arg)
    args = parser.parse_args(argv)

    spark = build_session(f"keyedjobs-stream-{args.job}")
    try:
        if args.job in SINGLE_STREAM:
            lines = spark.readStream.schema(LINE_SCHEMA).parquet(args.lines)
            SINGLE_STREAM[args.job](lines, spark.read.parquet(args.manifest), args.out, args.checkpoint)
        elif args.job == "amount_enrichment":
            amounts = spark.readStream.schema(LINE_SCHEMA).parquet(args.amount_lines)
            profiles = spark.readStream.schema(LINE_SCHEMA).parquet(args.profile_lines)
            S.run_amount_enrichment(amounts, profiles, spark.read.parquet(args.manifest), args.out, args.checkpoint)
        else:
            lines = read_table(spark, args.landing, LINE_TABLE[args.dataset])
            merge = MERGES[args.dataset](spark, lines, args.state)
            manifest = spark.readStream.schema(I.MANIFEST_SCHEMA).parquet(args.manifest_glob)
            I.run_incremental(manifest, args.checkpoint, merge)
    except Exception as exc:  # any failure must surface as a non-zero exit
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
