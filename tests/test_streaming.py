"""Streaming and incremental jobs: arrival in several runs, restarts, replays, redeliveries."""

import glob

from pyspark.sql import functions as F

from keyedjobs.plans import account_queries as A
from keyedjobs.plans import citation_queries as C
from keyedjobs.plans import text_queries as T
from keyedjobs.streaming import incremental as I
from keyedjobs.streaming import jobs as S
from keyedjobs.streaming.batches import LINE_SCHEMA, MergedTable, parts_after, read_batches, write_attempt
from tests.landing import FILE_SCHEMA, write_landing

# Made-up deliveries: file 3 is hidden, file 4 redelivers file 1's path with
# identical lines, file 7 redelivers file 5's path with different lines.
FILES = [
    (1, "text", "/landing/text/a.txt", 0.0, 0.5),
    (2, "text", "/landing/text/b.txt", 1.5, 2.0),
    (3, "text", "/landing/text/_tmp.txt", 1.0, 2.5),
    (4, "text", "/landing/text/a.txt", 0.0, 3.0),
    (5, "citations", "/landing/citations/c.txt", 0.0, 1.0),
    (6, "citations", "/landing/citations/d.txt", 2.0, 30.0),
    (7, "citations", "/landing/citations/c.txt", 0.0, 40.0),
]
LINES = {
    1: ["﻿stop pots\r", "tops  stop", None, ""],
    2: ["night thing\tthing", "Stop"],
    3: ["hidden words"],
    4: ["﻿stop pots\r", "tops  stop", None, ""],
    5: ['"CITING","CITED"', "9,100", "10,100", "10,100", "5"],
    6: ["11,100", "11,9"],
    7: ['"CITING","CITED"', "9,100", "12,100"],
}
RUN_ONE = (1, 2, 3, 5)


def build(spark, scratch):
    base = write_landing(spark, f"{scratch}/landing", FILES, LINES)
    lines = {t: spark.read.parquet(f"{base}/{t}.parquet") for t in ("text_lines", "citation_lines")}
    return base, lines


def stage(lines, folder, file_ids):
    """Deliver the given files into a stream folder, one sub-folder per file."""
    for fid in file_ids:
        lines.where(F.col("file_id") == fid).coalesce(1).write.parquet(f"{folder}/{fid}")


def stream(spark, folder):
    return spark.readStream.schema(LINE_SCHEMA).parquet(f"{folder}/*/*.parquet")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_stream_survives_restart(spark, scratch):
    base, lines = build(spark, scratch)
    files = spark.read.parquet(f"{base}/source_files.parquet")
    text = lines["text_lines"]
    stage(text, f"{scratch}/in", [f for f in RUN_ONE if f < 5])
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    S.run_word_count(stream(spark, f"{scratch}/in"), files, out, ck)
    first = dict(rows(S.read_word_count(spark, out)))
    assert first == {"stop": 2, "pots": 1, "tops": 1, "night": 1, "thing": 2, "Stop": 1}
    stage(text, f"{scratch}/in", [4])
    S.run_word_count(stream(spark, f"{scratch}/in"), files, out, ck)
    S.run_word_count(stream(spark, f"{scratch}/in"), files, out, ck)
    assert rows(S.read_word_count(spark, out)) == rows(T.word_count_job(spark, base))


def test_reverse_citation_stream_upserts_and_drops_replays(spark, scratch):
    base, lines = build(spark, scratch)
    files = spark.read.parquet(f"{base}/source_files.parquet")
    cites = lines["citation_lines"]
    # A replayed row: the same line_id stored twice.
    doubled = cites.unionByName(cites.where(F.col("line") == "10,100").limit(1))
    stage(doubled, f"{scratch}/in", [5])
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    S.run_reverse_citations(stream(spark, f"{scratch}/in"), files, out, ck)
    assert rows(S.read_reverse_citations(spark, out)) == [("100", ["10", "10", "9"])]
    stage(cites, f"{scratch}/in", [6, 7])
    S.run_reverse_citations(stream(spark, f"{scratch}/in"), files, out, ck)
    # File 7 is a later copy of file 5's path, so the stream ignores it.
    assert rows(S.read_reverse_citations(spark, out)) == [("100", ["10", "10", "11", "9"]), ("9", ["11"])]
    dedup_out = f"{scratch}/dedup"
    S.run_citation_dedup(stream(spark, f"{scratch}/in"), files, dedup_out, f"{scratch}/ck2")
    got = S.read_citation_dedup(spark, dedup_out)
    assert got.count() == got.select("line_id").distinct().count() == 7


def test_windowed_counts_drop_late_files(spark, scratch):
    base, lines = build(spark, scratch)
    files = spark.read.parquet(f"{base}/source_files.parquet")
    stage(lines["text_lines"], f"{scratch}/in", [1, 2])
    out = f"{scratch}/out"
    S.run_windowed_word_count(stream(spark, f"{scratch}/in"), files, out, f"{scratch}/ck", allowed_delay_hours=0)
    got = rows(S.read_windowed_word_count(spark, out).select(F.hour("window_start"), "word", "n"))
    # File 1 (written 12:00, arrived 12:30) is on time; file 2 (written 13:30,
    # arrived 14:00) arrives exactly at its window's end, which is still on time.
    assert got == [(12, "pots", 1), (12, "stop", 2), (12, "tops", 1), (13, "Stop", 1), (13, "night", 1), (13, "thing", 2)]
    S.run_windowed_word_count(stream(spark, f"{scratch}/in"), files, f"{scratch}/o2", f"{scratch}/ck2", allowed_delay_hours=-1)
    assert S.read_windowed_word_count(spark, f"{scratch}/o2").count() == 0
    assert S.read_late_files(spark, f"{scratch}/o2").count() == 2


def test_replayed_batch_is_read_once(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "word string, n bigint")
    write_attempt(df, f"{scratch}/t", 0)
    write_attempt(df, f"{scratch}/t", 0)
    write_attempt(df.withColumn("n", F.lit(2).cast("bigint")), f"{scratch}/t", 1)
    got = read_batches(spark, f"{scratch}/t", "word string, n bigint")
    assert rows(got) == [(0, "a", 1), (1, "a", 2)]


def test_large_batch_is_read_without_moving_its_rows(spark, scratch):
    write_attempt(spark.range(100).selectExpr("string(id) AS word", "id AS n"), f"{scratch}/t", 0)
    got = read_batches(spark, f"{scratch}/t", "word string, n bigint")
    assert got.count() == 100
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_counts_are_read_without_a_join(spark, scratch):
    counts = spark.sql("SELECT TIMESTAMP'2026-03-01 12:00:00' AS window_start, TIMESTAMP'2026-03-01 13:00:00' AS window_end, 'a' AS word, 2L AS n")
    write_attempt(counts, f"{scratch}/counts", 0)
    write_attempt(counts, f"{scratch}/counts", 1)
    got = S.read_windowed_word_count(spark, scratch)
    assert rows(got.select("word", "n")) == [("a", 4)]
    assert "Join" not in plan_of(got)


def test_streamed_citations_are_read_without_a_join(spark, scratch):
    write_attempt(spark.createDataFrame([(1, 5, "9", "100"), (2, 5, "10", "100")], S.EDGE_LOG), scratch, 0)
    got = S.read_reverse_citations(spark, scratch)
    assert rows(got) == [("100", ["10", "9"])]
    assert "Join" not in plan_of(got)


def test_profile_history_is_read_without_a_join(spark, scratch):
    profile = spark.sql("SELECT 1L AS line_id, 7L AS account_id, 'Oslo' AS city, 'baker' AS occupation, TIMESTAMP'2026-03-01 12:00:00' AS arrived_at")
    write_attempt(profile, f"{scratch}/profiles", 0)
    got = S.read_profile_history(spark, scratch)
    assert rows(got.select("account_id", "city")) == [(7, "Oslo")]
    assert "Join" not in plan_of(got)


def manifest_runs(spark, scratch, base, runs):
    files = spark.read.parquet(f"{base}/source_files.parquet")
    for i, ids in enumerate(runs):
        files.where(F.col("file_id").isin(list(ids))).coalesce(1).write.parquet(f"{scratch}/manifest/{i}")
    return spark.readStream.schema(FILE_SCHEMA).parquet(f"{scratch}/manifest/*/*.parquet")


def test_incremental_word_count_replaces_redelivered_paths(spark, scratch):
    base, lines = build(spark, scratch)
    state, ck = f"{scratch}/state", f"{scratch}/ck"
    merge = I.word_count_merge(spark, lines["text_lines"], state)
    I.run_incremental(manifest_runs(spark, scratch, base, [RUN_ONE]), ck, merge)
    assert dict(rows(I.read_word_counts(spark, state))) == {
        "stop": 2, "pots": 1, "tops": 1, "night": 1, "thing": 2, "Stop": 1
    }
    # A second run picks up the later deliveries only; running again changes nothing.
    spark.read.parquet(f"{base}/source_files.parquet").where("file_id IN (4, 6, 7)").coalesce(1).write.parquet(
        f"{scratch}/manifest/1"
    )
    stream_all = spark.readStream.schema(FILE_SCHEMA).parquet(f"{scratch}/manifest/*/*.parquet")
    I.run_incremental(stream_all, ck, merge)
    I.run_incremental(stream_all, ck, merge)
    assert rows(I.read_word_counts(spark, state)) == rows(T.word_count_job(spark, base))


def test_incremental_reverse_citations_replace_redelivered_edges(spark, scratch):
    base, lines = build(spark, scratch)
    state, ck = f"{scratch}/state", f"{scratch}/ck"
    merge = I.reverse_citations_merge(spark, lines["citation_lines"], state)
    I.run_incremental(manifest_runs(spark, scratch, base, [RUN_ONE, (6,)]), ck, merge)
    assert rows(I.read_reverse_citations(spark, state)) == [("100", ["10", "10", "11", "9"]), ("9", ["11"])]
    spark.read.parquet(f"{base}/source_files.parquet").where("file_id = 7").coalesce(1).write.parquet(
        f"{scratch}/manifest/2"
    )
    stream_all = spark.readStream.schema(FILE_SCHEMA).parquet(f"{scratch}/manifest/*/*.parquet")
    I.run_incremental(stream_all, ck, merge)
    want = rows(C.reverse_citations_job(spark, base))
    assert want == [("100", ["11", "12", "9"]), ("9", ["11"])]
    assert rows(I.read_reverse_citations(spark, state)) == want


def test_incremental_profile_merge_is_replay_safe(spark, scratch):
    files = [(1, "profiles", "/p/a", 0.0, 1.0), (2, "profiles", "/p/b", 0.0, 2.0), (3, "profiles", "/p/a", 0.0, 3.0)]
    lines = {1: ["id,city,occupation", "7,Oslo,baker", "8,Rome,"], 2: ["7,Lima,cook", "x,bad"], 3: ["8,Nice,poet"]}
    base = write_landing(spark, f"{scratch}/landing", files, lines)
    state = f"{scratch}/state"
    merge = I.profile_merge(spark, spark.read.parquet(f"{base}/profile_lines.parquet"), state)
    I.run_incremental(manifest_runs(spark, scratch, base, [(1, 2), (3,)]), f"{scratch}/ck", merge)
    got = rows(I.read_profiles(spark, state).select("account_id", "city", "occupation"))
    assert got == [(7, "Lima", "cook"), (8, "Nice", "poet")]
    assert rows(A.profile_upsert_merge(spark, base).select("account_id", "city", "occupation")) == got


def test_command_line_runs_resume(spark, scratch):
    from keyedjobs.streaming import cli

    base, lines = build(spark, scratch)
    stage(lines["text_lines"], f"{scratch}/in", [1, 2])
    args = ["word_count", f"{scratch}/in/*/*.parquet", f"{base}/source_files.parquet", f"{scratch}/out", f"{scratch}/ck"]
    assert cli.main(args) == 0
    stage(lines["text_lines"], f"{scratch}/in", [3, 4])
    assert cli.main(args) == 0
    assert rows(S.read_word_count(spark, f"{scratch}/out")) == rows(T.word_count_job(spark, base))
    assert cli.main(["incremental", "text", base, f"{base}/source_files.parquet", f"{scratch}/st", f"{scratch}/ck2"]) == 0
    assert rows(I.read_word_counts(spark, f"{scratch}/st")) == rows(T.word_count_job(spark, base))


def test_late_word_impact_counts_words_of_late_files(spark, scratch):
    from keyedjobs.streaming import queries as SQ

    # Made-up deliveries: file 1 arrives 20 hours after its hour ends (late),
    # file 2 on time, file 3 has no write time, file 4 re-delivers file 1's path.
    files = [
        (1, "text", "/t/a.txt", 0.0, 21.0),
        (2, "text", "/t/b.txt", 0.0, 0.5),
        (3, "text", "/t/c.txt", None, 0.5),
        (4, "text", "/t/a.txt", 0.0, 22.0),
    ]
    lines = {1: ["late word late"], 2: ["word on time"], 3: ["word"], 4: ["late word late"]}
    base = write_landing(spark, f"{scratch}/landing", files, lines)
    got = sorted(tuple(r) for r in SQ.late_word_impact(spark, base).collect())
    assert got == [("late", 2, 2, 1.0), ("word", 1, 3, 1 / 3)]


def test_citation_streams_keep_files_that_arrive_out_of_order(spark, scratch):
    files = [(n, "citations", f"/landing/citations/f{n}", 0, hours) for n, hours in ((1, 240), (2, 120), (3, 264))]
    base = write_landing(spark, f"{scratch}/landing", files, {1: ["5,1"], 2: ["6,1"], 3: ["7,1", "7,2"]})
    manifest, lines = spark.read.parquet(f"{base}/source_files.parquet"), spark.read.parquet(f"{base}/citation_lines.parquet")
    for n in (1, 2, 3):
        stage(lines.unionByName(lines), f"{scratch}/in", [n])  # every row twice
        S.run_reverse_citations(stream(spark, f"{scratch}/in"), manifest, f"{scratch}/lists", f"{scratch}/ck1")
        S.run_citation_dedup(stream(spark, f"{scratch}/in"), manifest, f"{scratch}/rows", f"{scratch}/ck2")
    assert rows(S.read_reverse_citations(spark, f"{scratch}/lists")) == [("1", ["5", "6", "7"]), ("2", ["7"])]
    assert S.read_citation_dedup(spark, f"{scratch}/rows").count() == 4


def test_profile_history_keeps_replaced_deliveries(spark, scratch):
    files = [(1, "profiles", "/landing/profiles/a", 0, 1), (2, "profiles", "/landing/profiles/b", 0, 2), (3, "profiles", "/landing/profiles/a", 0, 3)]
    base = write_landing(spark, f"{scratch}/landing", files, {1: ["7,Oslo,x"], 2: ["7,Rome,x"], 3: ["7,Oslo,x"]})
    got = A.profile_history(spark, base).orderBy("valid_from").collect()
    assert [r.city for r in got] == ["Oslo", "Rome", "Oslo"]


def test_merged_table_reads_few_parts_and_survives_replays(spark, scratch):
    table = MergedTable(spark, f"{scratch}/t", "word string, n bigint", I.summed("word"))
    assert table.current().count() == 0
    for batch in range(7):
        change = spark.createDataFrame([(f"w{batch}", 1), ("all", batch), ("gone", 1 if batch == 2 else -1 if batch == 5 else 0)], "word string, n bigint")
        for _ in range(1 + batch % 2):  # every other batch is replayed
            table.add(change, batch)
        assert dict(rows(table.current()))["all" if batch else "w0"] == (sum(range(batch + 1)) or 1)
    assert rows(table.current()) == sorted([("all", 21)] + [(f"w{batch}", 1) for batch in range(7)])
    assert parts_after(7) == [6, 5, 3] and parts_after(8) == [7]
    # The seventh batch completes no larger part, so it holds its own changes alone.
    assert rows(read_batches(spark, f"{scratch}/t", "word string, n bigint").where("batch_id = 6").drop("batch_id")) == [("all", 6), ("w6", 1)]


def test_overdraft_alerts_are_written_once_over_several_runs(spark, scratch):
    """Made-up accounts: 1 falls below zero twice, 2 in the second run, 3 touches zero, 4 recovers within its first file."""
    files = [(n, "amounts", f"/landing/amounts/f{n}", 0, n) for n in (1, 2, 3)] + [(4, "amounts", "/landing/amounts/f1", 0, 9)]
    base = write_landing(spark, f"{scratch}/landing", files, {
        1: ["id,name,amount", "1,a,5", "1,a,-6.50", "2,b,10", "3,c,1", "3,c,-1", "4,d,-2", "4,d,7"],
        2: ["2,b,-10.01", "1,a,100", "x"], 3: ["2,b,50", "1,a,-500", "4,d,-4", "3,c,0"], 4: ["3,c,-9"],
    })
    manifest, lines = spark.read.parquet(f"{base}/source_files.parquet"), spark.read.parquet(f"{base}/amount_lines.parquet")
    seen = []
    for n in (1, 2, 3, 4):
        stage(lines, f"{scratch}/in", [n])
        S.run_overdraft_alerts(stream(spark, f"{scratch}/in"), manifest, f"{scratch}/out", f"{scratch}/ck")
        seen.append([(account, line, float(balance)) for account, line, balance, _ in rows(S.read_overdraft_alerts(spark, f"{scratch}/out"))])
    assert seen[0] == [(1, 3, -1.5), (4, 7, -2.0)]
    assert seen[1] == seen[2] == seen[3] == [(1, 3, -1.5), (2, 9, -0.01), (4, 7, -2.0)]


def test_window_counts_are_added_up_by_more_tasks_for_more_counts(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "COUNTS_PER_TASK", 10)
    for n in (25, 95):
        out = f"{scratch}/{n}"
        counts = spark.range(n).selectExpr("timestamp'2026-04-01 12:00:00' AS window_start", "timestamp'2026-04-01 13:00:00' AS window_end", "string(id) AS word", "2L AS n")
        write_attempt(counts, f"{out}/counts", 0)
        write_attempt(counts, f"{out}/counts", 1)
        found = S.read_windowed_word_count(spark, out)
        assert f", {2 * n // 10 + 1}), REPARTITION_BY_NUM" in plan_of(found)
        assert found.where("n = 4").count() == found.count() == n


def test_incremental_citations_are_counted_by_more_tasks_for_more_edges(spark, scratch, monkeypatch):
    monkeypatch.setattr(I, "EDGES_PER_TASK", 10)
    edges = [f"{8000000 + n},4000217" for n in range(95)]
    base = write_landing(spark, f"{scratch}/landing", [(1, "citations", "/landing/citations/2026-04-01/a", 0, 1)], {1: edges})
    merge = I.reverse_citations_merge(spark, spark.read.parquet(f"{base}/citation_lines.parquet"), f"{scratch}/state")
    merge(spark.read.parquet(f"{base}/source_files.parquet"), 0)
    assert len(glob.glob(f"{scratch}/state/pair_changes/batch_id=0/attempt=*/part-*")) == 10
    assert [(row.cited, len(row.citing_ids)) for row in I.read_reverse_citations(spark, f"{scratch}/state").collect()] == [("4000217", 95)]
