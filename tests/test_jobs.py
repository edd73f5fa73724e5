"""The command-line jobs end to end: output format, order, refusal to overwrite, exit codes."""

import glob
import os

from keyedjobs.plans import jobs
from tests.landing import write_landing

# Made-up deliveries for the five file-to-file jobs.
FILES = [
    (1, "text", "/t/a.txt", 0.0, 1.0),
    (2, "text", "/t/.hidden", 0.0, 1.0),
    (3, "amounts", "/a/a.csv", 0.0, 1.0),
    (4, "profiles", "/p/p.csv", 0.0, 1.0),
    (5, "citations", "/c/c.csv", 0.0, 1.0),
]
LINES = {
    1: ["stop pots 10 9", "Stop tops B a"],
    2: ["ignored"],
    3: ["id,name,amount", "0123,Ann,5", "123,Bob,6", "123,Cy,7", "", " 9,Dee,1"],
    4: ["id,city,occupation", "123,Rome,poet", "0123,Oslo,", " 9,Lima,cook"],
    5: ['"CITING","CITED"', "9,100", "10,100", "10,100", "7,20,extra", "5"],
}


def out_lines(folder):
    parts = sorted(glob.glob(f"{folder}/part-*"))
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    return parts, text.splitlines()


def test_word_count_job_writes_sorted_tab_lines_and_refuses_existing(spark, scratch):
    base = write_landing(spark, f"{scratch}/in", FILES, LINES)
    assert jobs.main(["word_count", base, f"{scratch}/wc"]) == 0
    _, got = out_lines(f"{scratch}/wc")
    assert got == ["10\t1", "9\t1", "B\t1", "Stop\t1", "a\t1", "pots\t1", "stop\t1", "tops\t1"]
    assert jobs.main(["word_count", base, f"{scratch}/wc"]) == 1


def test_anagram_jobs(spark, scratch):
    base = write_landing(spark, f"{scratch}/in", FILES, LINES)
    assert jobs.main(["anagram_count", base, f"{scratch}/ac"]) == 0
    assert out_lines(f"{scratch}/ac")[1] == ["opst\t3"]
    assert jobs.main(["anagram_list", base, f"{scratch}/al"]) == 0
    assert out_lines(f"{scratch}/al")[1] == ["opst\tpots,stop,tops"]


def test_equi_join_job_single_file_exact_keys(spark, scratch):
    base = write_landing(spark, f"{scratch}/in", FILES, LINES)
    assert jobs.main(["equi_join", base, "0", base, "0", f"{scratch}/ej"]) == 0
    parts, got = out_lines(f"{scratch}/ej")
    assert len(parts) == 1
    assert sorted(got) == sorted([
        " 9\t 9,Dee,1, 9,Lima,cook",
        "0123\t0123,Ann,5,0123,Oslo,",
        "123\t123,Bob,6,123,Rome,poet",
        "123\t123,Cy,7,123,Rome,poet",
    ])
    assert got == sorted(got, key=lambda line: line.split("\t")[0].encode())
    # Field 2 is missing on the amount line " 9,Dee,1"? No: it has three fields, but
    # the profile line "0123,Oslo," has only two, so index 2 fails the job.
    assert jobs.main(["equi_join", base, "2", base, "2", f"{scratch}/ej2"]) == 1


def test_reverse_citations_job(spark, scratch, capsys):
    base = write_landing(spark, f"{scratch}/in", FILES, LINES)
    assert jobs.main(["reverse_citations", base, f"{scratch}/rc"]) == 0
    assert out_lines(f"{scratch}/rc")[1] == ["100\t10, 10, 9", "20\t7"]
    assert "malformed lines skipped: 1" in capsys.readouterr().err


def test_ingest_job_writes_typed_and_quarantine(spark, scratch):
    base = write_landing(spark, f"{scratch}/in", FILES, LINES)
    assert jobs.main(["ingest", "amounts", base, f"{scratch}/ia"]) == 0
    typed = spark.read.parquet(f"{scratch}/ia/typed")
    bad = spark.read.parquet(f"{scratch}/ia/quarantine")
    assert sorted(r.account_id for r in typed.collect()) == [123, 123, 123]
    assert sorted(r.line for r in bad.collect()) == ["", " 9,Dee,1"]
    assert os.path.isdir(f"{scratch}/ia/typed")


def test_word_and_anagram_jobs_read_plain_text(spark, scratch):
    os.makedirs(f"{scratch}/plain")
    with open(f"{scratch}/plain/a.txt", "wb") as f:  # made up: a byte-order mark and both line ends
        f.write("\ufeffstop pots\r\nstop it\n".encode())
    want = {"word_count": ["it\t1", "pots\t1", "stop\t2"], "anagram_count": ["opst\t2"], "anagram_list": ["opst\tpots,stop"]}
    for job, lines in want.items():
        assert jobs.main([job, "--text-files", f"{scratch}/plain", f"{scratch}/{job}"]) == 0
        assert out_lines(f"{scratch}/{job}")[1] == lines
