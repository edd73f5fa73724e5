"""Operators on documents against plain versions, on small rows that include odd ones."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from keyedjobs.llm import decontaminate, language_model, pieces, quality_votes, repeated_lines, secret_scan, simhash, token_counts

SCHEMA = "doc_id bigint, text string, source string, id string, m int"
PROSE = [" ".join(f"w{(k * n * n + n) % 97}x{n % 13}" for n in range(1, 70)) for k in range(1, 9)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, blank, repeated, long and multilingual ones."""
    texts = [None, "", " \n\t ", "one", "Zwei wörter", PROSE[0], PROSE[0], PROSE[0] + " more", PROSE[1] + "\n\n" + PROSE[2],
             PROSE[2] + "\n" + PROSE[1], "\n".join(PROSE * 30), "a b c d e f g h " * 30, "é😀 日本語 x" * 40]
    return [(n, text, "s", "clash", 0) for n, text in enumerate(texts)] + [(5, PROSE[0], "s", "clash", 0), (None, PROSE[3], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_fingerprints_and_groups(docs, rows, empty):
    def plain(text):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = words(w)
        grams = [" ".join(w[k : k + 3]) for k in range(len(w) - 2)] if len(w) >= 3 else [" ".join(w)] if w else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((r[0], f"{plain(r[1]):016x}") for r in rows)
    value = [int(r.fingerprint, 16) for r in got]
    for start, r in enumerate(got):
        reached, left = {start}, [start]
        while left:
            at = left.pop()
            near = {n for n in range(len(got)) if (value[n] ^ value[at]).bit_count() <= 3} - reached
            reached |= near
            left += near
        ids = [got[n].doc_id for n in reached if got[n].doc_id is not None]
        assert r.component_id == min(ids, default=None)
    assert simhash.near_duplicates(empty).count() == 0


def test_some_mask_avoids_every_three_bits():
    masks = simhash.covering_masks(3)
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a in range(64) for b in range(a, 64) for c in range(b, 64))


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    values = spark.createDataFrame([((1 << n) - 1,) for n in range(40)], "fingerprint bigint")
    assert simhash.component_labels(simhash.fingerprint_links(values, 3)).select("component").distinct().count() == 1


def test_quality_measures(docs, rows, empty):
    got = {r.doc_id: r for r in quality_votes.judge_quality(docs).collect() if r.doc_id is not None}
    for doc_id, text, *_ in rows[:-2]:
        w = words(text)
        runs = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        often = Counter(runs)
        repeated = {at for k, run in enumerate(runs) if often[run] > 1 for at in range(k, k + 8)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert not (r.base_failed and r.kept)
    assert quality_votes.judge_quality(empty).count() == 0
    assert quality_votes.keep_good(docs).columns == docs.columns


def test_votes_separate_poor_texts(spark):
    """Made-up corpus: a tenth of the texts is full of symbols and exclamation marks."""
    texts = [(n, " ".join(f"{w}#!" if n % 10 == 0 else w for w in PROSE[n % 8].split()) + f" end{n}") for n in range(300)]
    got = quality_votes.judge_quality(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert all(r.kept == (r.doc_id % 10 > 0) for r in got)


def test_repeated_passages(docs, rows, empty):
    got = {r.doc_id: r for r in repeated_lines.delete_repeated_lines(docs).collect() if r.doc_id is not None}
    seen = {(PROSE[3],)}  # a null id sorts first; all runs of enough words count, however long
    for doc_id, text, *_ in rows[:-2]:
        lines = (text or "").split("\n")
        full = [k for k, line in enumerate(lines) if words(line)]
        deleted = set()
        for a in range(len(full)):
            held = 0
            for b in range(a, len(full)):
                held += len(words(lines[full[b]]))
                if held >= 50:
                    run = tuple(lines[k] for k in full[a : b + 1])
                    if run in seen:
                        deleted.update(range(full[a], full[b] + 1))
                    seen.add(run)
        left = "\n".join(line for k, line in enumerate(lines) if k not in deleted)
        assert (got[doc_id].text, got[doc_id].deleted_lines) == (text if text is None else left, len(deleted)), doc_id
    assert repeated_lines.delete_repeated_lines(empty).count() == 0


def test_passages_of_many_short_lines(spark):
    poem = "\n".join(f"line number {n}" for n in range(40))
    got = repeated_lines.delete_repeated_lines(spark.createDataFrame([(1, "a\n" + poem), (2, poem + "\nb"), (3, "line number 7")], "doc_id int, text string"))
    assert [r.text for r in got.orderBy("doc_id").collect()] == ["a\n" + poem, "b", "line number 7"]
    again = repeated_lines.delete_repeated_lines(got)  # which has a column of that name
    assert [(r.text, r.deleted_lines) for r in again.orderBy("doc_id").collect()] == [("a\n" + poem, 0), ("b", 0), ("line number 7", 0)]


def test_overlapping_copies(spark):
    """Made-up text: a line of ten words, so that five of them make a passage."""
    line = "a b c d e f g h i j"
    got = repeated_lines.delete_repeated_lines(spark.createDataFrame([(1, "\n".join([line] * 20 + ["end"]))], "doc_id int, text string"))
    assert [tuple(r) for r in got.collect()] == [(1, line + "\nend", 19)]


def test_copies_go_to_their_last_line(spark):
    """Made-up lines: the last ones hold too few words to begin, or end, a shortest run."""
    lines = [" ".join(f"l{k}w{n}" for n in range(size)) for k, size in enumerate([7, 25, 25, 3, 4])]
    short = [f"s{n}" for n in range(40)]
    texts = ["\n".join(lines), "\n".join(lines), "\n".join(["new", *lines, "", "end"]), PROSE[0] + "\n" + "\n".join(short), "\n".join([PROSE[0], *short[:30], "end"])]
    got = repeated_lines.delete_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert [r.text for r in got.orderBy("doc_id").collect()] == [texts[0], "", "new\n\nend", texts[3], "end"]


def test_leaks_are_found_also_reordered(spark, docs, empty):
    item = [f"q{n}" for n in range(40)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (None, PROSE[0]), (1, " ".join(item))], "item_id int, text string")
    texts = [(1, "x " + " ".join(item[20:] + ["y"] + item[:20])), (2, " ".join(item[:15])), (3, None), (4, "Q" + " ".join(item).upper()[1:])]
    got = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id int, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in got} == {(1, 1, 1.0), (4, 1, 1.0)}
    assert decontaminate.find_leaks(docs, items).count() == 0
    assert decontaminate.find_leaks(empty, items).count() == 0


def test_tiling_marks_longest_matches_first():
    assert decontaminate.tile([1, 2, 3, 4], [0, 1, 9, 10, 11], [1, 2, 2, 3, 4], 2) == 4
    assert decontaminate.tile([7, 7, 7], [0, 1, 2, 3, 4, 5], [7] * 6, 3) == 5


def test_bigram_scores(docs, rows, empty):
    got = {r.doc_id: r for r in language_model.score_texts(docs, "doc_id % 3 > 0", strength=5.0).collect()}
    texts = {}
    for doc_id, text, *_ in rows:
        texts.setdefault(doc_id, []).append([*words((text or "").lower()), None])
    train = [t for doc_id, all_ in texts.items() if doc_id and doc_id % 3 for t in all_]
    count, pairs = Counter(w for t in train for w in t), Counter(p for t in train for p in zip([None, *t], t))
    total = sum(count.values())
    p = lambda w: (count[w] + 0.1) / (total + 0.1 * (len(count) + 1))
    for doc_id, all_ in texts.items():
        r = got[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (sum(map(len, all_)), sum(count[w] > 0 for t in all_ for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10(p(w)) for t in all_ for w in t))
        score = sum(math.log10((pairs[a, w] + 5 * p(w)) / (count[a] + 5)) for t in all_ for a, w in zip([None, *t], t))
        assert r.score == pytest.approx(score, abs=1e-4 * r.n_tokens)
    assert language_model.score_texts(empty, "true").count() == 0


def test_scores_do_not_depend_on_groups(spark, monkeypatch):
    """Made-up corpus: one long text has every learned occurrence of a pair that many others hold."""
    texts = [(0, "a b " * 2000)] + [(n, f"a b c{n}") for n in range(1, 60)]
    docs = spark.createDataFrame(texts, "doc_id int, text string").coalesce(1)
    scores = lambda: {r.doc_id: r.score / r.n_tokens for r in language_model.score_texts(docs, "doc_id = 0", strength=5.0).collect()}
    expected = scores()
    monkeypatch.setattr(language_model, "GROUP_TOKENS", 400)
    assert scores() == pytest.approx(expected, abs=1e-4)  # each token has a rounded score


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_come_from_the_cache(spark, docs, rows, empty, scratch, name):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], name), f"{scratch}/cache"
    count = token_counts.load_counter(name, open(path, "rb").read())
    expected = Counter((r[0], len((r[1] or "").encode()), count([r[1] or ""])[0]) for r in rows)
    for _ in range(2):
        assert Counter(map(tuple, token_counts.count_tokens(docs, path, cache).collect())) == expected
        assert spark.read.parquet(cache).count() == len({r[1] or "" for r in rows})
    assert token_counts.count_tokens(empty, path, cache).count() == 0


def test_pieces_take_the_best_path_and_decode(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = pieces.encode_pieces(docs, path).collect()
    assert len(got) == len(rows) and all(r.round_trip for r in got)
    assert pieces.encode_pieces(empty, path).count() == 0
    model = pieces.PieceModel(open(path, "rb").read())
    score = {text: value for text, value in ((k, v[1]) for k, v in model.automaton.items())}
    for text in ("▁hello,", "▁antidisestablishmentarianism", "▁▁a", "▁日本"):
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[k] + score.get(text[k:end], model.unknown_score if end == k + 1 else -math.inf) for k in range(end)))
        ids = model.best_path(text)
        if not set(ids) & set(model.bytes.values()):
            assert sum(score[model.texts[n]] for n in ids) == best[-1]
    assert model.decode(np.frombuffer(model.encode("  a\x00😀 b "), np.int32)) == "  a\x00😀 b "


def test_secrets(spark, docs, empty, rows):
    """All credentials here are made up for the test."""
    body = "A" * 30
    token = "ghp_" + body + secret_scan.checksum62(body)
    text = f"é Password: 'abcdefghijkl' token=short AKIA{'B' * 14} {'0a' * 8} {token} ghp_{'A' * 36}"
    got = secret_scan.scan_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    spans = {span.split(":")[0]: text[int(span.split(":")[1]) : int(span.split(":")[2])] for span in got.spans.split(",")}
    assert spans == {"assign": "Password: 'abcdefghijkl", "access": f"AKIA{'B' * 14}", "hex": "0a" * 8, "github": token}
    assert (got.n_assign, got.n_access, got.n_hex) == (1, 1, 1)
    assert secret_scan.scan_secrets(docs).count() == len(rows)
    assert secret_scan.scan_secrets(empty).count() == 0
