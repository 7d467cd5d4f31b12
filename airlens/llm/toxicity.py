"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only toxic documents are known; the rest is a mixture of clean and toxic ones.
The classifier minimises the non-negative positive-unlabelled risk: with class
prior p, the cost of calling clean text toxic is estimated on unlabelled text
less p times the same cost on toxic text, and is never let below zero, where a
flexible model would only be fitting the sample.

A document's features are its words and their first three to five bytes, which
catch inflected and compounded forms. Each counts once, so a single abusive word
weighs the same in a short and in a very long text. All features that are clearly
more or less frequent in toxic documents enter the model, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from airlens.llm.text import ALPHANUMERIC, SpanHashes, Words, slices

SEED = 7
TOXIC_ROWS = 3_000
STEMS = (3, 4, 5)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word hashes (sorted) and the bias, all in log-odds."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic for each text; null and empty texts get that of a text without known words."""
        hashes, owner = features(texts)
        likely = np.zeros(1 << 16, bool)
        likely[self.words & 0xFFFF] = True
        at = np.flatnonzero(likely[hashes & 0xFFFF])
        count = max(len(self.words), 1)
        place = np.searchsorted(self.words, hashes[at]) % count
        real = self.words[place] == hashes[at] if len(at) else np.zeros(0, bool)
        owner, place = np.divmod(np.unique(owner[at[real]] * count + place[real]), count)
        odds = self.bias + np.bincount(owner, self.weights[place], minlength=len(texts))
        return 1 / (1 + np.exp(-odds))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all words and stems, and the row of the text each stands in."""
    found = Words(texts, ALPHANUMERIC)
    spans, owner, size = SpanHashes(found.data), found.owner, found.ends - found.starts
    hashes, owners = [spans.of(found.starts, found.ends)], [owner]
    for length in STEMS:
        longer = size > length
        hashes.append(spans.of(found.starts[longer], found.starts[longer] + length))
        owners.append(owner[longer])
    return (np.concatenate(hashes) >> np.uint64(32)).astype(np.uint32), np.concatenate(owners)


def learn(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    toxic_rows: int = TOXIC_ROWS,
    unlabelled_rows: int = 8_000,
) -> ToxicityModel:
    """Fit on at most `toxic_rows` and `unlabelled_rows` documents, drawn by a seeded hash of doc_id.

    Both tables need doc_id and text; `prior` is the share of toxic documents to
    expect. Without toxic examples the model gives every text the prior.
    """
    prior = min(max(prior, 1e-3), 0.5)
    positive, mixed = _word_sets(toxic, toxic_rows), _word_sets(unlabelled, unlabelled_rows)
    if not positive or not mixed:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), float(np.log(prior / (1 - prior))))
    words = _telling_words(positive, mixed)
    weights, bias = _fit(_Presence(positive, words), _Presence(mixed, words), prior)
    return ToxicityModel(words, weights, bias)


def drawn(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """Up to `rows` documents among `ids`, drawn by a seeded hash of doc_id; only ids are shuffled, no texts."""
    known = docs.select("doc_id").join(ids.select("doc_id"), "doc_id", "left_semi")
    return docs.join(F.broadcast(_first_ids(known, rows)), "doc_id")


def _first_ids(ids: DataFrame, rows: int) -> DataFrame:
    return ids.select("doc_id").distinct().orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id").limit(rows)


def _word_sets(docs: DataFrame, rows: int) -> list[np.ndarray]:
    """The distinct word hashes of up to `rows` documents."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owner = features(part["text"])
                pairs = np.unique(owner.astype(np.uint64) << np.uint64(32) | hashes)
                cuts = np.searchsorted(pairs, np.arange(1, len(part)).astype(np.uint64) << np.uint64(32))
                sets = [own.astype(np.uint32).tobytes() for own in np.split(pairs, cuts)]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary())], ["words"])

    # Bounded by `rows` ids.
    sample = docs.join(F.broadcast(_first_ids(docs, rows)), "doc_id").select("text").mapInArrow(hashed, "words binary")
    return [np.frombuffer(row, np.uint32) for row in sample.toArrow()["words"].to_pylist()]


def _telling_words(positive: list, mixed: list, least_z: float = 5.0, support: int = 3) -> np.ndarray:
    """Words whose share of toxic documents differs from that of unlabelled ones beyond chance."""
    (a, in_a), (b, in_b) = (np.unique(np.concatenate(x), return_counts=True) for x in (positive, mixed))
    words = np.union1d(a[in_a >= support], b[in_b >= support])
    share = []
    for known, counts, rows in ((a, in_a, len(positive)), (b, in_b, len(mixed))):
        place = np.minimum(np.searchsorted(known, words), len(known) - 1)
        share.append(np.where(known[place] == words, counts[place], 0) / rows)
    pooled = (share[0] * len(positive) + share[1] * len(mixed)) / (len(positive) + len(mixed))
    spread = np.sqrt(pooled * (1 - pooled) * (1 / len(positive) + 1 / len(mixed))) + 1e-9
    z = np.abs(share[0] - share[1]) / spread
    return words[z >= least_z]


class _Presence:
    """Which of `words` each document has, as pairs of row and column; a last column holds 1 for every document."""

    def __init__(self, sets: list[np.ndarray], words: np.ndarray):
        every = np.concatenate(sets)
        here = np.isin(every, words)
        self.rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[here]
        self.columns = np.searchsorted(words, every[here])
        self.shape = len(sets), len(words) + 1

    def __len__(self) -> int:
        return self.shape[0]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Each document's sum of the weights of its words, and the last weight."""
        return np.bincount(self.rows, weights[self.columns], self.shape[0]) + weights[-1]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Each word's sum of the values of its documents, and last the sum of all values."""
        return np.append(np.bincount(self.columns, values[self.rows], self.shape[1] - 1), values.sum())


def _fit(positive: _Presence, mixed: _Presence, prior: float, steps: int = 400, decay: float = 2e-4):
    """Adam on the non-negative risk with logistic loss; returns weights and bias."""

    def sigmoid(x):
        return 0.5 * (1 + np.tanh(0.5 * x))

    weights = np.zeros(positive.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        g_p, g_u = positive.sums(weights), mixed.sums(weights)
        missed = -prior * positive.totals(sigmoid(-g_p)) / len(positive)
        clean = mixed.totals(sigmoid(g_u)) / len(mixed) - prior * positive.totals(sigmoid(g_p)) / len(positive)
        clean_risk = np.logaddexp(0, g_u).mean() - prior * np.logaddexp(0, g_p).mean()
        # Below zero the clean part is overfitted: step back from it instead.
        gradient = missed + clean if clean_risk >= 0 else -clean
        gradient[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column, from 0 to 1: the higher, the likelier toxic."""

    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        scores = [model.score(part["text"]) for part in slices(batch, "text")]
        return pa.array(np.concatenate([np.empty(0), *scores]), pa.float64())

    return arrow_udf(scored, "double")(text)
