"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airlens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_ranking(docs, queries, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, counts, counts.total()) for doc_id, counts in held if counts]
    n, words = len(held), sum(size for _, _, size in held)
    df = Counter(t for _, counts, _ in held for t in counts)
    for item, text in set(queries):
        scored = []
        for doc_id, counts, size in held:
            m = 75 + 25 * size * n // words
            score = 0
            for t in terms(text):
                if t in counts:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                    score += w * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
            if score:
                scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, absent, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item, rank, None if absent else doc_id, -score


@pytest.mark.parametrize("shard", [2_000, 32_000_000])
def test_rankings_equal_a_plain_scan(spark, odd_docs, no_docs, tmp_path, monkeypatch, shard):
    monkeypatch.setattr(search, "SHARD_BYTES", shard)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(4000)]
    rows = [(5000 - k, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for k in range(700)]
    rows += [(6000 + k, rows[3][1]) for k in range(50)] + [(7000, "É é ÉÉ W1-w1_W1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    queries = [(k, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for k in range(40)]
    queries += [(50, rows[3][1]), (50, rows[3][1]), (51, None), (52, ""), (53, "unknown"), (54, "É long cat"), (55, "é w1 W1")]
    # The index is built in this process's workers, which get the shard size with the function.
    search.build_index(docs.repartition(3)).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    found = search.search(index, spark.createDataFrame(queries, "item_id long, text string"), k=20)
    want = sorted(plain_ranking([tuple(r) for r in docs.collect()], queries, 20), key=str)
    assert sorted(map(tuple, found.collect()), key=str) == want
    nothing = search.build_index(no_docs)
    assert search.search(nothing, spark.createDataFrame(queries, "item_id long, text string")).count() == 0


def test_lists_that_cannot_matter_are_not_decompressed():
    rng = np.random.default_rng(1)
    lengths = np.full(5000, 50)
    lists = {}
    for term, share in ((1, 0.01), (2, 0.9)):
        docs = np.flatnonzero(rng.random(5000) < share)
        gaps = np.diff(docs, prepend=0)
        starts = np.arange(0, len(docs), search.BLOCK)
        gaps[starts] = docs[starts]
        packed, ends = search.pack_numbers(np.stack([gaps, np.ones_like(docs)], axis=1).ravel())
        stops = np.append(starts[1:], len(docs))
        blocks = np.array(list(zip(docs[stops - 1], [1] * len(starts), [50] * len(starts), ends[2 * stops - 1])), search.BLOCK_KIND)
        lists[term] = search.Postings(blocks.tobytes(), packed.tobytes(), lambda n: n + 50)
    rare, common = lists[1], lists[2]
    docs, scores = search.search_shard([(1, 5000), (2, 1)], lists, lengths + 50, 5, least=5000 * rare.highest)
    assert len(docs) == len(rare.all(lengths + 50)[0]) and scores.min() >= 5000 * rare.highest
    assert -1 not in common.known and len(common.known) < len(common.blocks)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**40)))
def test_packed_numbers_come_back(values):
    packed, ends = search.pack_numbers(np.array(values, np.int64))
    assert search.unpack_numbers(packed).tolist() == values and len(ends) == len(values)
