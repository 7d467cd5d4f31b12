"""Language, toxicity, notices and the lattice model."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airlens.llm import language, lattice, notices, toxicity
from airlens.llm.encoding import tokenizer_file

EN = "the and of water house with that this would there over under light night".split()
DE = "der und die wasser haus mit dass dieses über unter licht nacht schule straße".split()


@pytest.fixture(scope="module")
def two_languages(spark):
    rng = np.random.default_rng(3)
    rows = [(k, " ".join(rng.choice((EN, DE)[k % 2], 30)), ("en", "de")[k % 2]) for k in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_messages_equal_a_plain_recursion():
    rng = np.random.default_rng(0)
    evidence, change, begins = rng.normal(size=(57, 3)), rng.random((3, 3)), np.zeros(57, bool)
    change /= change.sum(axis=1, keepdims=True)
    begins[[0, 20, 21, 40]] = True
    forward, backward = language._messages(evidence, begins, change)
    got = forward * backward
    a, b, e = np.zeros((57, 3)), np.ones((57, 3)), np.exp(evidence)
    for t in range(57):
        a[t] = (np.full(3, 1 / 3) if begins[t] else a[t - 1] @ change) * e[t]
    for t in range(55, -1, -1):
        b[t] = np.ones(3) if begins[t + 1] else change @ (e[t + 1] * b[t + 1])
    want = a * b
    assert np.allclose(got / got.sum(1, keepdims=True), want / want.sum(1, keepdims=True))


def test_words_of_mixed_text_are_labelled_by_language(two_languages, odd_docs, no_docs):
    model = language.learn(two_languages)
    text = " ".join(EN + DE)
    found = language.Words(pa.array([text]), language.LETTERS)
    best = [model.languages[k] for k in model.label(found).argmax(axis=1)]
    assert sum(a == b for a, b in zip(best, ["en"] * len(EN) + ["de"] * len(DE))) >= len(best) - 2
    rows = odd_docs.select("doc_id", language.language(F.col("text"), model).alias("f")).collect()
    assert {r.doc_id: r.f.lang_pred for r in rows if r.doc_id in (1, 2, 8)} == {1: "und", 2: "und", 8: "und"}
    assert all(0 <= r.f.score <= 1 for r in rows)
    nothing = language.learn(no_docs)
    assert odd_docs.select(language.language(F.col("text"), nothing).alias("f")).where("f.lang_pred != 'und'").count() == 0


def test_clean_text_in_many_languages_is_kept(spark):
    # Made-up languages: each has letters of its own.
    rng = np.random.default_rng(5)
    words = [["".join(rng.choice(list(letters), 6)) for _ in range(20)] for letters in ("abcde", "fghij", "klmno", "pqrst", "uvwxy")]
    rows = [(k, " ".join(rng.choice(words[k % 5], 30)), "abcde"[k % 5]) for k in range(400)]
    rows += [(1000, " ".join(w for own in words for w in own), None), (1001, "12 -- 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.with_language(spark, docs, "").select("doc_id").collect()}
    assert kept == {*range(400), 1000}


def test_random_letters_go_and_missing_languages_are_filled_in(spark, two_languages):
    rng = np.random.default_rng(9)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    rows = [(900 + k, " ".join("".join(rng.choice(letters, rng.integers(2, 9))) for _ in range(40)), None) for k in range(20)]
    rows += [(950, " ".join(EN[:8] + DE[:7]), None), (951, None, "en"), (952, "", None), (953, " ".join(EN), None)]
    docs = two_languages.union(spark.createDataFrame(rows, two_languages.schema))
    docs = docs.selectExpr("*", "doc_id as found", "text as row", "1 as _hash")  # names that the stages use themselves
    kept = corpus_pipeline.with_language(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r.doc_id: r for r in kept.collect()}
    assert found.keys() == {*range(200), 950, 953}
    assert found[953].lang == "en" and found[950].lang in ("en", "de") and found[3].lang == "de" and found[3].found == 3
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.with_language(spark, unlabelled, "").count() == docs.count()
    assert corpus_pipeline.with_language(spark, docs.limit(0), "").count() == 0


def test_other_stages_keep_columns_of_any_name(spark, odd_docs, no_docs):
    names = ["copies", "size", "target", "_draw", "_hash", "_kept", "row", "root"]
    for docs in (odd_docs.drop("size"), no_docs.drop("size")):
        clashing = docs.withColumns({name: F.lit(name) for name in names})
        for stage in (corpus_pipeline.without_near_duplicates, corpus_pipeline.mixed):
            got = stage(spark, clashing, "")
            assert got.columns == clashing.columns
            assert all(r[name] == name for r in got.collect() for name in names)


def test_toxic_words_are_learned_from_positive_and_unlabelled_text(spark, odd_docs, no_docs):
    # Made-up abuse: "grumbolt" and its forms mark toxic documents.
    rng = np.random.default_rng(4)
    rows = []
    for k in range(600):
        words = rng.choice(EN, 40).tolist()
        if k % 5 == 0:
            words[7] = "grumbolt" + ("", "s", "ery")[k % 3]
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = docs.where("doc_id % 10 = 0 and doc_id < 400")
    model = toxicity.learn(known, docs.where("doc_id < 400"), prior=0.2)
    scored = docs.where("doc_id >= 400").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 5 == 0) for r in scored]) > 0.97
    assert all(0 <= r.s <= 1 for r in odd_docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect())
    assert toxicity.learn(no_docs, docs, prior=0.1).score(pa.array(["a", None])).round(6).tolist() == [0.1, 0.1]


def test_every_word_of_a_large_toxic_vocabulary_counts(spark):
    # Made-up abuse: 250 words that share no beginning, each in four toxic documents.
    rng = np.random.default_rng(6)
    abuse = [f"{chr(97 + k % 26)}{chr(97 + k // 26)}q{k:05d}" for k in range(250)]
    rows = [(k, " ".join([*rng.choice(EN, 5), abuse[k % 250]])) for k in range(1000)]
    rows += [(k, " ".join(rng.choice(EN, 6))) for k in range(1000, 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn(docs.where("doc_id < 1000"), docs.where("doc_id >= 1000"), prior=0.1)
    assert (model.score(pa.array([f"the {word} house" for word in abuse])) >= 0.5).all()
    assert (model.score(pa.array(["the night", "water and light"])) < 0.5).all()


def test_notices_are_found_with_errors_and_placed(spark, odd_docs, no_docs):
    text = "Genral Public-Licence v3. ALL  rights\nreserved; cc by cc BY-NC. kit license, Apache Lisense"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = notices.find_notices(docs).first()
    assert row.n_words == 16
    assert [(n.label, n.word, n.errors) for n in row.notices] == [
        ("gpl", 0, 2), ("reserved", 4, 0), ("cc-by", 7, 0), ("cc-by", 9, 0), ("apache", 14, 1),
    ]
    found = {r.doc_id: (r.n_words, r.notices) for r in notices.find_notices(odd_docs).collect()}
    assert found[1] == found[2] == (0, []) and found[7][0] == 30_000
    assert notices.find_notices(no_docs).count() == 0


def test_lattice_sums_all_segmentations():
    pieces = lattice.Pieces(tokenizer_file("piece_bpe_32k.model"))
    number = {p: k for k, p in enumerate(pieces.pieces)}

    def summed(word):
        word = b" " + word
        reach = [1.0] + [0.0] * len(word)
        for b in range(1, len(word) + 1):
            reach[b] = sum(reach[a] * pieces.start[number[word[a:b]]] for a in range(b) if word[a:b] in number)
        return math.log10(reach[-1])

    words = [b"the", "été".encode(), b"internationalization", b"x", b"\xff\xfe", b"the"]
    assert np.allclose(lattice.log10_words(words, pieces, pieces.start), list(map(summed, words)))
    expected = lattice.expected_pieces(words, np.ones(len(words)), pieces, pieces.start)
    sizes = np.array(list(map(len, pieces.pieces)))
    assert math.isclose(expected @ sizes, sum(len(w) + 1 for w in words), rel_tol=1e-9)  # pieces cover every byte


def test_documents_get_word_counts_over_all_training_rows(odd_docs, no_docs):
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    rows = lattice.score_documents(odd_docs, F.col("doc_id") != 9, vocabulary).collect()
    texts = odd_docs.collect()
    counts = {}
    for r in texts:
        if r.doc_id not in (9, None):
            for word in [*(r.text or "").encode().lower().split(), None]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())

    def base(text):
        tokens = [*(text or "").encode().lower().split(), None]
        return sum(math.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)

    assert {r.train_tokens for r in rows} == {total}
    got, want = (sorted(x) for x in ([r.base_score for r in rows], [base(r.text) for r in texts]))
    assert np.allclose(got, want)
    assert all(b >= a for a, b in pairwise(sorted(r.score for r in rows))) and all(r.score < 0 for r in rows)
    assert lattice.score_documents(no_docs, F.lit(True), vocabulary).count() == 0
