"""Encoding, token files and packing against the tokenizers library itself."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airlens.llm import packing, token_files, words
from airlens.llm.encoding import WordEncoder, encoder, tokenizer_file
from airlens.sources.storage import new_run_folder

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def plain(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_cached_encoding_equals_the_library(name):
    whole = plain(name)
    parts = [" ", "\n", "\x85", "\u2009", "×", "…", ",", "\t", "\x1c", "　", "a", "The", "'s", "é", "é", ".", "!", "9", "İ", "Σ", "<|endoftext|>"]

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.sampled_from(parts), max_size=12).map("".join))
    def check(text):
        ids, at = encoder(tokenizer_file(name)).encode(pa.array([text, None, text]))
        want = whole(text)
        assert ids.tolist() == want + want and at.tolist() == [0, len(want), len(want), 2 * len(want)]

    check()


def test_token_files_return_every_document_in_order(spark, odd_docs):
    path = new_run_folder(spark, "test-tokens")
    token_files.write_tokens(odd_docs, path, tokenizer_file(FILES[0]))
    rows = token_files.read_tokens(spark, path).orderBy("start").collect()
    whole = plain(FILES[0])
    want = sorted(((r.doc_id is not None, r.doc_id or 0, whole(r.text) + [1]) for r in odd_docs.collect()), key=lambda r: r[:2])
    assert [(r.doc_id is not None, r.doc_id or 0, r.tokens) for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0, *(len(w[2]) for w in want)])[:-1].tolist()
    assert [r.doc_id for r in token_files.find_tokens(spark, path, [7, 100]).collect()] == [7]


def test_an_empty_table_gives_no_tokens_and_no_pieces(spark, no_docs):
    path = new_run_folder(spark, "test-tokens")
    token_files.write_tokens(no_docs, path, tokenizer_file(FILES[0]))
    assert spark.read.schema("doc_id long").orc(path).count() == 0
    assert packing.pack_documents(no_docs, tokenizer_file(FILES[1])).count() == 0


def test_packing_keeps_every_id_once_within_capacity(odd_docs):
    pieces = packing.pack_documents(odd_docs.coalesce(1), tokenizer_file(FILES[1]), capacity=64).collect()
    whole = plain(FILES[1])
    want = sorted(len(whole(r.text)) + 1 for r in odd_docs.collect())
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        filled = by_sequence.setdefault(p.sequence_id, 0)
        assert p.offset == filled and len(p.ids) == 4 * p.length
        by_sequence[p.sequence_id] = filled + p.length
    assert max(by_sequence.values()) <= 64
    assert len(by_sequence) == -(-sum(want) // 64)
    alone = [p for p in pieces if p.doc_id == 7]
    ids = b"".join(p.ids for p in sorted(alone, key=lambda p: p.start))
    assert np.frombuffer(ids, "<u4").tolist() == whole("long " * 30_000) + [0]


def test_differencing_is_near_equal():
    sizes = np.random.default_rng(1).integers(1, 100, 200).tolist()
    groups = packing.difference(sizes, 8)
    sums = [sum(sizes[k] for k in group) for group in groups]
    assert sorted(k for group in groups for k in group) == list(range(200))
    assert max(sums) - min(sums) <= 2


def test_words_are_numbered_once_and_forgotten_when_full():
    rows = words.WordRows(bits=6)
    hashes = np.random.default_rng(2).integers(1, 1 << 10, 30, np.uint64) << np.uint64(54) | np.arange(30, dtype=np.uint64)
    rows.add(hashes)
    assert rows.find(hashes).tolist() == list(range(30)) and rows.find(np.array([99], np.uint64)).tolist() == [-1]
    small = WordEncoder(tokenizer_file(FILES[1]), ids=5)
    whole = plain(FILES[1])
    for text in ("one two three four five six", "seven one", "two three"):
        assert small.encode(pa.array([text]))[0].tolist() == whole(text)
