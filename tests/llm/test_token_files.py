"""Token files against the tokenizer library, and the code against its rules."""

import os
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyedjobs.llm.huffman import Code, code_lengths
from keyedjobs.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id bigint, text string, id string, part string"
# Made-up texts: null, blank, repeated, very long and multilingual ones, with tokens that look special.
TEXTS = [None, "", " \n\t ", "one", "Zwei wörter", "Don't <|endoftext|>x<|endoftext|> it's 12.5%|", "é “quoted”. “.” '.'s",
         "a b\x1cc\x0bd", "é😀 日本語。(x)' " * 9, "word another, Third. ABC " * 20_000]


def best_lengths(counts, limit):
    """The smallest total size of a prefix code, by trying all sorted lengths."""
    def totals(left, room, longest):
        if not left:
            yield 0
            return
        for length in range(1, longest + 1):
            if room >= Fraction(1, 1 << length):
                yield from (left[0] * length + rest for rest in totals(left[1:], room - Fraction(1, 1 << length), length))
    return min(totals(sorted(counts), Fraction(1), limit))


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 5))
@settings(max_examples=60, deadline=None)
def test_lengths_are_the_best_within_the_limit(counts, limit):
    lengths = code_lengths(np.array(counts), limit)
    assert lengths.max() <= limit and sum(Fraction(1, 1 << int(n)) for n in lengths) <= 1
    assert int((lengths * counts).sum()) == best_lengths(counts, limit)


@given(st.lists(st.lists(st.integers(0, 300), max_size=400), max_size=5), st.integers(9, 20))
@settings(max_examples=60, deadline=None)
def test_blocks_decode_to_what_was_encoded(blocks, limit):
    flat = np.array([n for block in blocks for n in block], np.uint32)
    symbols, counts = np.unique(flat, return_counts=True)
    code = Code(symbols.astype(np.int64), code_lengths(counts, limit))
    sizes = np.array([len(block) for block in blocks], np.int64)
    words, n_words, stretches, n_stretches = code.encode(flat, sizes)
    split = lambda values, n: np.split(values, np.cumsum(n)[:-1]) if n.size else []
    texts = [(own.tobytes(), at, size) for own, at, size in zip(split(words, n_words), split(stretches, n_stretches), sizes)]
    assert code.decode(texts).tolist() == flat.tolist()
    for text, block in zip(texts, blocks):
        assert code.decode([text]).tolist() == block


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_hold_the_library_s_ids_in_order(spark, scratch, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(len(TEXTS) - n, text, "clash", "clash") for n, text in enumerate(TEXTS)] + [(3, "again", None, None), (None, "no id", None, None)]
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), path, f"{scratch}/files", end=1)
    tokenizer = Tokenizer.from_file(path)
    expected = sorted((row[0] or -1, [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]) for row in rows)
    found = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda row: row.start)
    assert [row.id or -1 for row in found] == [key for key, _ in expected]
    assert [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found)])[:-1].tolist()
    assert sorted((row.id or -1, np.frombuffer(row.ids, "<u4").tolist()) for row in found) == expected
    assert [row.n_tokens for row in found] == [len(row.ids) // 4 for row in found]


def test_no_documents(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], SCHEMA), path, f"{scratch}/files", end=1)
    assert read_token_files(spark, f"{scratch}/files").collect() == []
