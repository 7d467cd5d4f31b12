"""Language of every word by a linear-chain conditional random field.

A word's evidence is the sum of learned weights of its character n-grams (with
the word's edges, so they act as affixes) and of the word itself (a lexicon).
Learned transition weights say how readily the language changes from one word
to the next. Forward-backward gives each word's probability of each language,
with the whole text taken into account, so passages in another language are
labelled as such. A document's language is the one with the most words.

Messages along the chain are products of small matrices, so a long stretch of
text is cut into blocks, each block's product is computed side by side, and the
exact messages follow from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from airlens.llm.text import SpanHashes, Words, byte_table, slices, sum_by_text

NO_LANGUAGE = "und"
SEED = 11
TABLE_BITS = 17
GRAMS = (2, 3, 4)
# Letters, and everything outside ASCII.
LETTERS = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalpha()))


def _slots(found: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature: a table slot per position, and each word's first and last position."""
    shift = np.uint32(32 - TABLE_BITS)
    letters = np.where(LETTERS[found.data], found.data, 32).astype(np.uint32)
    gram = letters
    for size in range(2, max(GRAMS) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) + letters[size - 1 :]
        if size in GRAMS:
            slots = ((gram + np.uint32(size)) * np.uint32(0x9E3779B1)) >> shift
            first = found.starts - 1
            yield slots, first, np.maximum(found.ends + 2 - size, first)
    whole = SpanHashes(found.data).of(found.starts, found.ends) >> np.uint64(64 - TABLE_BITS)
    yield whole.astype(np.uint32), np.arange(len(found)), np.arange(1, len(found) + 1)


def _evidence(found: Words, table: np.ndarray) -> np.ndarray:
    """Sum of the table's rows over the features of each word: log-scores (words, languages)."""
    return sum(_by_kind(found, table))


def _by_kind(found: Words, table: np.ndarray) -> Iterator[np.ndarray]:
    """The same sum for each kind of feature: letter sequences by length, then the word itself."""
    for slots, first, last in _slots(found):
        running = np.zeros((len(slots) + 1, table.shape[1]))
        np.cumsum(table[slots], axis=0, out=running[1:])
        yield running[last] - running[first]


def _messages(evidence: np.ndarray, begins: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of every word; `begins` marks the first word of each text.

    `change` holds the transition weights as probabilities from row to column;
    a text begins with any language alike.
    """
    n, k = evidence.shape
    width = max(1, int(np.sqrt(n)))
    blocks = -(-n // width)
    likely = np.ones((blocks * width, k))
    np.exp(evidence - evidence.max(axis=1, keepdims=True), out=likely[:n])
    fresh = np.zeros(blocks * width, bool)
    fresh[:n] = begins
    likely = np.ascontiguousarray(likely.reshape(blocks, width, k).swapaxes(0, 1))
    fresh = np.ascontiguousarray(fresh.reshape(blocks, width).T)

    # Each block's effect on any incoming message.
    effect = np.broadcast_to(np.eye(k), (blocks, k, k))
    for t in range(width):
        moved = (effect.reshape(-1, k) @ change).reshape(blocks, k, k)
        if fresh[t].any():
            moved = np.where(fresh[t][:, None, None], effect.sum(axis=2, keepdims=True) / k, moved)
        effect = moved * likely[t][:, None, :]
        effect /= effect.max(axis=(1, 2), keepdims=True)
    into, back = np.full((blocks, k), 1 / k), np.full((blocks, k), 1 / k)
    for b in range(1, blocks):
        into[b] = into[b - 1] @ effect[b - 1]
        into[b] /= into[b].sum()
    for b in range(blocks - 2, -1, -1):
        back[b] = effect[b + 1] @ back[b + 1]
        back[b] /= back[b].sum()

    forward, backward = np.empty_like(likely), np.empty_like(likely)
    for t in range(width):
        into = np.where(fresh[t][:, None], 1 / k, into @ change) * likely[t]
        into /= into.sum(axis=1, keepdims=True)
        forward[t] = into
    for t in range(width - 1, -1, -1):
        backward[t] = back
        seen = back * likely[t]
        back = np.where(fresh[t][:, None], 1.0, seen @ change.T)
        back /= back.sum(axis=1, keepdims=True)
    return tuple(m.swapaxes(0, 1).reshape(-1, k)[:n] for m in (forward, backward))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, feature weights (slots, languages) and transition probabilities."""

    languages: list[str]
    table: np.ndarray
    change: np.ndarray

    def label(self, found: Words) -> np.ndarray:
        """Probability of each language for each word."""
        return self._labelled(found)[0]

    def _labelled(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Also how many features of each word have a learned weight, two-letter sequences left out."""
        if not len(found) or not self.languages:
            return np.zeros((len(found), len(self.languages))), np.zeros(len(found))
        first, *rest = _by_kind(found, np.column_stack([self.table, self.met]))
        known = sum(rest)
        forward, backward = _messages((first + known)[:, :-1], _begins(found), self.change)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True), known[:, -1]

    @cached_property
    def met(self) -> np.ndarray:
        """Which features have a learned weight."""
        return (self.table != 0).any(axis=1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, the share of its words' probability that it holds, and the words' fit.

        Languages that hold equal shares rank in alphabetical order. The fit is the
        share of a text's short letter sequences that the model has met. It is high
        for text in any mix of known languages and low for letters at random.
        """
        found = Words(texts, LETTERS)
        words, known = self._labelled(found)
        if not self.languages:
            return [NO_LANGUAGE] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        running = np.concatenate([np.zeros((1, words.shape[1])), np.cumsum(words, axis=0)])
        shares = (running[found.first[1:]] - running[found.first[:-1]]) / np.maximum(found.counts, 1)[:, None]
        # A word of n letters, with its edges, has n three-letter and n - 1 four-letter sequences, and is a feature itself.
        features = sum_by_text(2.0 * (found.ends - found.starts), found.first)
        chance = self.met.mean()
        fits = (sum_by_text(known, found.first) / np.maximum(features, 1) - chance) / max(1 - chance, 0.05)
        best = shares.argmax(axis=1)
        lettered = _lettered(found, texts)
        named = [self.languages[b] if has else NO_LANGUAGE for b, has in zip(best.tolist(), lettered.tolist())]
        return named, *(np.where(lettered, np.clip(x, 0, 1), 0.0) for x in (shares.max(axis=1), fits))


def _begins(found: Words) -> np.ndarray:
    begins = np.zeros(len(found), bool)
    begins[found.first[:-1][found.counts > 0]] = True
    return begins


def _lettered(found: Words, texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    latin = np.concatenate([[0], np.cumsum((found.data >= 97) & (found.data <= 122))])
    has = latin[found.offsets[1:]] > latin[found.offsets[:-1]]
    for k in np.flatnonzero(~has & (found.counts > 0)):
        has[k] = any(map(str.isalpha, texts[int(k)].as_py()))
    return has


def learn(docs: DataFrame, rows: int = 150, words: int = 40) -> LanguageModel:
    """Fit on the whole texts of about `rows` documents of each language.

    `docs` needs doc_id, text and lang; rows without a language are left out.
    Texts are cut into runs of `words` words, and runs of different languages
    strung together, so changes are learned too.
    """
    known = docs.where("lang is not null and text is not null")
    counts = {lang: n for lang, n in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 0)), np.zeros((0, 0)))
    languages = sorted(counts)
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, rows / counts[lang]))))
    draw = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1_000_000)) / 1_000_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Words(part["text"], LETTERS)
                langs, runs = [], []
                for lang, first, last in zip(part["lang"].to_pylist(), found.first.tolist(), found.first[1:].tolist()):
                    for start in range(first, last, words):
                        end = min(start + words, last) - 1
                        langs.append(lang)
                        runs.append(found.data[found.starts[start] : found.ends[end]].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(runs, pa.binary())], ["lang", "run"])

    chosen = known.where(draw < share[F.col("lang")])
    sample = chosen.select("text", "lang").mapInArrow(run, "lang string, run binary").toArrow()
    order = np.random.default_rng(SEED).permutation(len(sample))
    sample = sample.take(pa.array(order)).combine_chunks()
    labels = np.array([languages.index(lang) for lang in sample["lang"].to_pylist()], int)
    return _fit(sample["run"].to_pylist(), labels, languages)


def _fit(runs: list[bytes], labels: np.ndarray, languages: list[str], chain: int = 8, passes: int = 4) -> LanguageModel:
    """Stochastic gradient ascent (Adagrad) on the probability of the labels of chains of runs."""
    k = len(languages)
    table, change = np.zeros((1 << TABLE_BITS, k)), np.eye(k) * 3.0
    seen_table, seen_change = np.full(table.shape, 1e-2), np.full((k, k), 1e-2)
    batch = 40 * chain

    def probabilities(weights):
        e = np.exp(weights - weights.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    for _ in range(passes):
        for at in range(0, len(runs), batch):
            part, gold = runs[at : at + batch], labels[at : at + batch]
            found = Words(pa.array(part, pa.large_binary()), LETTERS)
            if not len(found):
                continue
            truth = np.eye(k)[np.repeat(gold, found.counts)]
            begins = np.zeros(len(found), bool)
            heads = found.first[:-1:chain]
            begins[heads[heads < len(found)]] = True
            moves = probabilities(change)
            evidence = _evidence(found, table)
            forward, backward = _messages(evidence, begins, moves)
            expected = forward * backward
            expected /= expected.sum(axis=1, keepdims=True)
            error = truth - expected
            gradient = np.zeros_like(table)
            for slots, first, last in _slots(found):
                word = np.repeat(np.arange(len(found)), last - first)
                position = np.arange(len(word)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
                used = slots[first[word] + position]
                for c in range(k):
                    gradient[:, c] += np.bincount(used, error[word, c], minlength=len(table))
            seen_table += gradient**2
            table += 0.1 * gradient / np.sqrt(seen_table)
            inner = np.flatnonzero(~begins[1:])
            likely = np.exp(evidence - evidence.max(axis=1, keepdims=True))
            pairs = forward[inner][:, :, None] * moves * (likely * backward)[inner + 1][:, None, :]
            pairs /= pairs.sum(axis=(1, 2), keepdims=True)
            counted = truth[inner].T @ truth[inner + 1]
            # Transition weights are kept as probabilities, so their rows' gradients are centred.
            gap = counted - pairs.sum(axis=0)
            gap -= moves * gap.sum(axis=1, keepdims=True)
            seen_change += gap**2
            change += 0.1 * gap / np.sqrt(seen_change)
    return LanguageModel(languages, table, probabilities(change))


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred, score and fit for a text column.

    Null texts and texts without a letter are `und` with score and fit 0. The score
    of others is the share of their words that is in the predicted language; the fit
    is the share of their letter sequences that known languages have.
    """

    def predicted(texts: pa.Array) -> pa.Array:
        names, scores, fits = [], [np.empty(0)], [np.empty(0)]
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            named, shares, clear = model.predict(part["text"])
            names += named
            scores.append(shares)
            fits.append(clear)
        columns = [pa.array(names, pa.string()), *(pa.array(np.concatenate(x), pa.float64()) for x in (scores, fits))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "fit"])

    # Not declared deterministic, or Spark would run it once for a filter on the result and again for its columns.
    return arrow_udf(predicted, "lang_pred string, score double, fit double").asNondeterministic()(text)
