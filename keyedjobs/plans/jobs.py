"""Command-line jobs: read a landing folder, compute, write text or tables to a new folder.

Run with ``spark-submit -m keyedjobs.plans.jobs <job> ...`` or
``python -m keyedjobs.plans.jobs <job> ...``. Every job refuses to write into
an existing folder and exits non-zero on any failure.

Jobs:

* ``word_count IN OUT``            -- ``word<TAB>n`` lines in word order
* ``anagram_count IN OUT``         -- ``signature<TAB>n_words`` for groups of 2+
* ``anagram_list IN OUT``          -- ``signature<TAB>w1,w2,...`` for groups of 2+
* ``equi_join IN1 I1 IN2 I2 OUT``  -- ``key<TAB>left_line,right_line`` as one file
* ``reverse_citations IN OUT``     -- ``cited<TAB>a, b, ...``
* ``ingest DATASET IN OUT``        -- typed parquet table and quarantine table

With ``--text-files``, IN of the first five names a folder of plain text files
instead, read at any depth.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedjobs.operators import graph as G
from keyedjobs.operators import joins as J
from keyedjobs.operators import words as W
from keyedjobs.operators.ingest import parse_amounts, parse_citations, parse_profiles
from keyedjobs.session import build_session
from keyedjobs.sources.landing import HEADERS, Landing
from keyedjobs.sources.text_files import read_lines, write_kv_text


def input_lines(spark: SparkSession, folder: str, dataset: str, text_files: bool) -> DataFrame:
    """Lines of plain text files at any depth below ``folder``, or the live lines of a landing folder."""
    return read_lines(spark, folder, recursive=True) if text_files else Landing(spark, folder).live_lines(dataset)


def run_word_count(spark: SparkSession, in_dir: str, out_dir: str, text_files: bool = False) -> None:
    words = W.tokenize(input_lines(spark, in_dir, "text", text_files), keep=(), positions=False)
    write_kv_text(W.word_count(words), out_dir, "word", "n")


def run_anagram_count(spark: SparkSession, in_dir: str, out_dir: str, text_files: bool = False) -> None:
    write_kv_text(W.anagram_count(input_lines(spark, in_dir, "text", text_files)), out_dir, "signature", "n_words")


def run_anagram_list(spark: SparkSession, in_dir: str, out_dir: str, text_files: bool = False) -> None:
    lists = W.anagram_list(input_lines(spark, in_dir, "text", text_files))
    write_kv_text(lists, out_dir, "signature", F.array_join("words", ","))


def equi_join_lines(
    spark: SparkSession, left_dir: str, left_index: int, right_dir: str, right_index: int, text_files: bool = False
) -> DataFrame:
    """Amount lines of ``left_dir`` joined to profile lines of ``right_dir`` on the given fields."""

    def side(folder: str, dataset: str, index: int) -> DataFrame:
        lines = input_lines(spark, folder, dataset, text_files)
        return J.key_by_field(lines.where((F.col("line") != HEADERS[dataset]) & (F.col("line") != "")), index)

    return J.equi_join(side(left_dir, "amounts", left_index), side(right_dir, "profiles", right_index))


def run_equi_join(
    spark: SparkSession, left_dir: str, left_index: int, right_dir: str, right_index: int, out_dir: str, text_files: bool = False
) -> None:
    joined = equi_join_lines(spark, left_dir, left_index, right_dir, right_index, text_files)
    value = F.concat(F.col("left_line"), F.lit(","), F.col("right_line"))
    write_kv_text(joined, out_dir, "join_key", value, single_file=True)


def run_reverse_citations(spark: SparkSession, in_dir: str, out_dir: str, text_files: bool = False) -> int:
    """Write the inbound adjacency lists; returns the number of malformed lines skipped."""
    lines = input_lines(spark, in_dir, "citations", text_files)
    edges = G.text_edges(lines, HEADERS["citations"], keep=())
    lists = G.adjacency(edges, "cited", "citing", "citing_ids")
    write_kv_text(lists, out_dir, "cited", F.array_join("citing_ids", ", "))
    return lines.where(F.col("line") != HEADERS["citations"]).count() - edges.count()


PARSERS = {"amounts": parse_amounts, "profiles": parse_profiles, "citations": parse_citations}


def run_ingest(spark: SparkSession, dataset: str, in_dir: str, out_dir: str) -> tuple[int, int]:
    """Write ``OUT/typed`` and ``OUT/quarantine`` parquet tables; returns their row counts."""
    lines = Landing(spark, in_dir).live_lines(dataset)
    valid, bad = PARSERS[dataset](lines, HEADERS[dataset])
    valid.write.mode("errorifexists").parquet(f"{out_dir}/typed")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    reread = spark.read.parquet
    return reread(f"{out_dir}/typed").count(), reread(f"{out_dir}/quarantine").count()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyedjobs", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    text_help = "input is folders of plain text files, not landing folders"
    for name in ("word_count", "anagram_count", "anagram_list", "reverse_citations"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--text-files", action="store_true", help=text_help)
    p = sub.add_parser("equi_join")
    p.add_argument("--text-files", action="store_true", help=text_help)
    p.add_argument("left_input")
    p.add_argument("left_index", type=int)
    p.add_argument("right_input")
    p.add_argument("right_index", type=int)
    p.add_argument("output")
    p = sub.add_parser("ingest")
    p.add_argument("dataset", choices=sorted(PARSERS))
    p.add_argument("input")
    p.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session(f"keyedjobs-{args.job}")
    try:
        if args.job == "word_count":
            run_word_count(spark, args.input, args.output, args.text_files)
        elif args.job == "anagram_count":
            run_anagram_count(spark, args.input, args.output, args.text_files)
        elif args.job == "anagram_list":
            run_anagram_list(spark, args.input, args.output, args.text_files)
        elif args.job == "reverse_citations":
            skipped = run_reverse_citations(spark, args.input, args.output, args.text_files)
            print(f"malformed lines skipped: {skipped}", file=sys.stderr)
        elif args.job == "equi_join":
            run_equi_join(
                spark, args.left_input, args.left_index, args.right_input, args.right_index, args.output, args.text_files
            )
        elif args.job == "ingest":
            n_valid, n_bad = run_ingest(spark, args.dataset, args.input, args.output)
            print(f"typed rows: {n_valid}, quarantined lines: {n_bad}", file=sys.stderr)
    except Exception as exc:  # any failure must surface as a non-zero exit
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
