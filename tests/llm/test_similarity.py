"""Near-duplicates, fingerprints and mixing against brute force on small rows."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlens.llm import fingerprints, mixing, simhash, vectors
from airlens.llm.components import connected_components


def roots(n, links):
    low = list(range(n))
    while True:
        before = low[:]
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 100 + k) for k in range(1, 40)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {
        **dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100)
    }


def test_near_documents_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(50)]
    rows = []
    for k in range(40):
        text = [rng.choice(words) for _ in range(300)]
        for copy in range(rng.choice((1, 1, 4))):
            near = text[:]
            near[copy] = "new"
            rows.append((1000 - len(rows), " ".join(near)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    found = simhash.near_duplicates(docs).collect()
    prints = [r.fp & (2**64 - 1) for r in found]
    links = [(i, j) for i in range(len(found)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    group = roots(len(found), links)
    for i, r in enumerate(found):
        assert r.component_id == min((q.doc_id for j, q in enumerate(found) if group[j] == group[i] and q.doc_id), default=None)
    assert simhash.keep_one_of_each(docs).count() == len(set(group))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 8))
    rows = [(k, (base[k % 60] + 0.04 * rng.normal(size=8)).tolist(), k % 2) for k in range(300)]
    rows += [(300 + k, rows[0][1], 0) for k in range(5)]
    usable = len(rows)
    nan = float("nan")
    rows += [(400, None, 0), (401, [0.0] * 8, 0), (402, [nan] * 8, 0), (403, [None] * 8, 1), (404, rows[0][1], None), (405, [1.0], 0), (406, [], 0)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    units = np.array([r[1] for r in rows[:usable]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:usable]])
    near = (units @ units.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    low = roots(usable, list(zip(*np.nonzero(near))))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    for k in range(usable):
        root = rows[low[k]][0]
        assert got[rows[k][0]] == (near[k].sum(), root, root == rows[k][0])
    assert all(got[v] == (0, v, True) for v in range(400, 407))


@settings(max_examples=200, deadline=None)
@given(st.text("ab", max_size=80), st.text("ab", max_size=80), st.integers(0, 80), st.integers(0, 80))
def test_common_extension_equals_a_plain_scan(a, b, i, j):
    i, j = min(i, len(a)), min(j, len(b))
    shared = 0
    while i + shared < len(a) and j + shared < len(b) and a[i + shared] == b[j + shared]:
        shared += 1
    assert fingerprints.PrefixHashes(a).common_extension(i, fingerprints.PrefixHashes(b), j) == shared
    one, two = fingerprints.fingerprint(a), fingerprints.fingerprint(b)
    assert (one == two) == (a == b) and 0 <= fingerprints.likeness(one, two) <= 1


def test_likeness_counts_what_is_shared_between_edits_and_at_other_places():
    rng = random.Random(6)
    # Made-up words, so that different texts share next to nothing.
    text, other = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(1500)) for _ in range(2))

    def near(a, b):
        return fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))

    assert 0.95 < near(text, "X" + text[1:-1] + "X") < 1
    assert near(text, text[:900] + "X" + text[901:5000] + "some more" + text[5000:9000] + "X" + text[9001:]) > 0.95
    assert near(text, text[6000:] + text[:6000]) > 0.95
    assert abs(near(text, other[:2000] + text[2000:7000] + other[7000:]) - 5000 / len(text)) < 0.15
    assert near(text, other) < 0.05
    assert near("X" + "long " * 3000 + "X", "Y" + "long " * 3000 + "Y") > 0.95
    assert near("X" + "long " * 3000, "Y" + "long " * 300) < 0.11


def test_fingerprint_columns_equal_the_plain_functions(odd_docs):
    prints = fingerprints.fingerprints(F.col("text"), F.upper("text"))
    rows = odd_docs.select("text", prints.alias("p")).withColumn("near", fingerprints.likenesses(F.col("p")[0], F.col("p")[1])).collect()
    for r in rows:
        assert r.p[0] == fingerprints.fingerprint(r.text) and r.near == fingerprints.likeness(*r.p)


def test_mix_reaches_targets_and_is_repeatable(spark, odd_docs, no_docs):
    rng = random.Random(8)
    rows = [(k, "word " * rng.randint(1, 9), rng.choice("aaaabcdef")) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    by_source = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target"), F.first("source_size")).collect()
    total = sum(r[3] for r in by_source)
    assert abs(sum(r[2] for r in by_source) - 1.5 * total) < 1e-6 * total
    assert all(abs(r.taken - r[2]) <= 5 and r[2] <= 2 * r[3] for r in by_source)
    open_levels = {round(r[2] / (3, 1, 2)[k % 3], 6) for k, r in enumerate(sorted(by_source)) if r[2] < 2 * r[3]}
    assert len(open_levels) <= 1  # sources below their cap share by weight
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(mixing.mix_sources(docs).select("doc_id", "copies").collect())
    odd = mixing.mix_sources(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("copies > 2").count() == 0
    assert mixing.mix_sources(no_docs).count() == 0
