"""Personal data: exact rules against plain patterns, dynamic programming against trying every set of spans."""

import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airlens.llm import personal

# The rules as plain patterns, each searched from left to right.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def allowed(kind, span):
    digits = [int(c) for c in span if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits[::-1])]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


PIECES = ["a", "B.", "@", ".", "-", " ", "+", "1", "23", "255", "256", "4539148803436467", "1.2.3.4", "x@y.z", "(", ")", "é", "+1 (499) 555-6503", "\n"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_exact_rules_equal_plain_patterns(text):
    want = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if allowed(k, m[0])]
    assert personal.exact_spans(text) == want


def test_the_best_and_the_likely_spans_equal_trying_all_sets():
    rng = np.random.default_rng(4)
    spans = [(0, 2, 1), (1, 3, 0), (2, 5, 2), (2, 5, 3), (3, 4, 1), (4, 6, 0), (0, 6, 2)]
    scores = rng.normal(size=len(spans))
    sets = [s for n in range(5) for s in combinations(range(len(spans)), n)
            if all(spans[a][1] <= spans[b][0] or spans[b][1] <= spans[a][0] for a, b in combinations(s, 2))]
    weight = np.array([np.exp(scores[list(s)].sum()) for s in sets])
    chances, total = personal._chances(spans, scores)
    want = [sum(w for s, w in zip(sets, weight) if k in s) / weight.sum() for k in range(len(spans))]
    assert np.allclose(chances, want) and np.isclose(total, np.log(weight.sum()))

    class Scored(personal.SpanModel):
        def scored(self, text):
            return sorted(((*span, score) for span, score in zip(spans, scores)), key=lambda r: r[1])

    best = sorted(sets[int(weight.argmax())], key=lambda k: spans[k])
    assert Scored({}).find("") == [(personal.KINDS[spans[k][2]], *spans[k][:2]) for k in best]


@pytest.fixture(scope="module")
def model(no_docs):
    return personal.learn(no_docs)


def test_other_ways_of_writing_are_found_and_other_numbers_left(model):
    # Made-up data.
    text = "call (743) 555-3824 or mail anna (at) web dot org, card 4785 3805 9239 1138, from 10.20.130.140."
    found = [(kind, text[a:b], exact) for kind, a, b, exact in personal.all_spans(text, model)]
    assert found == [
        ("email", "anna (at) web dot org", False), ("ip", "10.20.130.140", True),
        ("card", "4785 3805 9239 1138", False), ("phone", "(743) 555-3824", False),
    ]
    for other in ("on 2021-03-04 10:15:33", "id 20210304101533", "isbn 978-3-16-148410-0", "3.14159265358979", "it was at home. the", 'x = "24be64439e3e49cf46b2d7c9"'):
        assert personal.all_spans(other, model) == []


def test_odd_rows_keep_their_place(spark, odd_docs, no_docs, model):
    rows = personal.find_personal(odd_docs, model).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd_docs.collect())
    assert all(r.spans == [] for r in rows)
    assert personal.find_personal(no_docs, model).count() == 0
    long = spark.createDataFrame([(1, "1 " * 50_000 + "a" * 100_000 + "@b.cd")], "doc_id long, text string")
    assert [(s.kind, s.start, s.exact) for s in personal.find_personal(long, model).first().spans if s.exact] == [("email", 100_000, True)]
