"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for every position, a polynomial hash of all
characters before it, modulo a prime and for two bases. The hash of any span
follows from two entries, so spans can be compared at once, and the longest
common extension from two positions is found by binary search.

A fingerprint keeps the length, the hash of the whole text and hashes of up to
31 prefixes and suffixes at even distances. Two fingerprints tell how long a
beginning and an end their texts share, again by binary search.

For what texts share between several edits or at different places, it also keeps
a sample of all spans of 12 characters: those with the smallest hashes, and how
often each occurs. The hash alone decides, so two texts that share a span both
keep it or both leave it out, wherever it stands. The shared part of the samples
estimates the shared part of the texts, with a standard error of at most about
5 %; texts with no more different spans than the sample holds are compared exactly.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

PRIME = np.uint64(2**31 - 1)
BASES = (1_000_003, 1_299_709)
SAMPLES = 32
SPAN = 12
SPANS = 128


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of both bases and of their inverses modulo the prime, for 2**bits positions."""
    tables = []
    for inverse in (False, True):
        rows = []
        for base in BASES:
            step = np.uint64(pow(base, -1, int(PRIME)) if inverse else base)
            row = np.ones(1, np.uint64)
            while len(row) < 1 << bits:  # the known powers times the next one give as many again
                row = np.concatenate([row, row * (row[-1] * step % PRIME) % PRIME])
            rows.append(row)
        tables.append(np.stack(rows))
    return tuple(tables)


class PrefixHashes:
    """The prefix array of one text."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.powers, self.inverses = _powers(max(12, self.length.bit_length()))
        self.sums = np.zeros((2, self.length + 1), np.uint64)
        np.cumsum(codes * self.powers[:, : self.length] % PRIME, axis=1, out=self.sums[:, 1:])

    def spans(self, starts, ends) -> np.ndarray:
        """62-bit hashes of the spans between `starts` and `ends`, equal for equal characters."""
        low, high = (self.sums[:, ends] - self.sums[:, starts]) % PRIME * self.inverses[:, starts] % PRIME
        return low << np.uint64(31) | high

    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """The SPANS smallest hashes of all spans of SPAN characters, in order, and how often each occurs."""
        count = max(0, self.length - SPAN + 1)
        sums = self.sums[0]
        hashes = (sums[SPAN:] - sums[:count]) % PRIME * self.inverses[0, :count] % PRIME
        # Mostly a few times SPANS hashes lie below this; where spans repeat too much for that, all are sorted.
        low = hashes[hashes < int(PRIME) * 4 * SPANS // max(count, 4 * SPANS)]
        found, times = np.unique(low, return_counts=True)
        if len(found) < SPANS and len(low) < count:
            found, times = np.unique(hashes, return_counts=True)
        return found[:SPANS], times[:SPANS]

    def common_extension(self, at: int, other: PrefixHashes, other_at: int) -> int:
        """How many characters from `at` on equal those of `other` from `other_at` on."""
        low, high = 0, min(self.length - at, other.length - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(at, at + middle) == other.spans(other_at, other_at + middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(text: str | None) -> str:
    """`length.whole.prefixes.suffixes.spans.times` in hexadecimal; null counts as empty.

    `times` has an entry for each span, left empty for a span that occurs once.
    """
    hashes = PrefixHashes(text or "")
    n = hashes.length
    marks = np.arange(1, n // _step(n) + 1) * _step(n)
    marks = marks[marks < n]
    zero = np.zeros(len(marks), int)
    whole, prefixes, suffixes = (
        hashes.spans(0, n),
        hashes.spans(zero, marks),
        hashes.spans(n - marks, zero + n),
    )
    spans, times = hashes.sample()
    cut = [(x & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex() for x in (prefixes, suffixes, spans)]
    often = ",".join(f"{k:x}" if k > 1 else "" for k in times.tolist())
    return f"{n:x}.{int(whole):016x}.{'.'.join(cut)}.{often}"


def _step(length: int) -> int:
    """Distance between samples: the smallest power of two that needs fewer than SAMPLES of them."""
    return 1 << max(0, (length // SAMPLES).bit_length())


def likeness(a: str, b: str) -> float:
    """Share of the longer text that the other one has too: 1 for equal texts only, 0 if they share nothing.

    The larger of two measures counts: the shared beginning and end, and the shared spans at any place.
    """
    if a == b:
        return 1.0
    (n, _, *ends_a, spans_a, times_a), (m, _, *ends_b, spans_b, times_b) = a.split("."), b.split(".")
    n, m = int(n, 16), int(m, 16)
    step, longer = max(_step(n), _step(m)), max(n, m)
    ends = sum(_shared(x, step // _step(n), y, step // _step(m)) for x, y in zip(ends_a, ends_b)) * step
    anywhere = _shared_spans(_sample(spans_a, times_a), _sample(spans_b, times_b)) * longer
    return min(max(ends, anywhere), n, m, longer - 1) / longer


def _sample(spans: str, times: str) -> dict[int, int]:
    """How often each sampled span occurs, by ascending hash."""
    hashes = np.frombuffer(bytes.fromhex(spans), ">u4").tolist()
    return dict(zip(hashes, (int(k, 16) if k else 1 for k in times.split(","))))


def _shared_spans(a: dict[int, int], b: dict[int, int]) -> float:
    """Share of the spans of the text with more of them that the other one has too."""
    # A full sample says nothing of hashes above its last one.
    known = min((next(reversed(x)) for x in (a, b) if len(x) == SPANS), default=int(PRIME))
    in_a, in_b = (sum(k for span, k in x.items() if span <= known) for x in (a, b))
    both = sum(min(a[span], b[span]) for span in a.keys() & b.keys() if span <= known)
    return both / max(in_a, in_b, 1)


def _shared(a: str, every_a: int, b: str, every_b: int) -> int:
    """How many leading samples agree; once one differs all later ones do."""
    low, high = 0, min(len(a) // (8 * every_a), len(b) // (8 * every_b))
    while low < high:
        middle = (low + high + 1) // 2
        i, j = 8 * (middle * every_a - 1), 8 * (middle * every_b - 1)
        if a[i : i + 8] == b[j : j + 8]:
            low = middle
        else:
            high = middle - 1
    return low


def fingerprints(*texts: Column) -> Column:
    """An array of the fingerprints of several text columns; a text that repeats in a batch is hashed once."""

    def of_columns(*columns: pd.Series) -> pd.Series:
        known = {text: fingerprint(text) for text in set().union(*columns)}
        return pd.Series([[known[text] for text in row] for row in zip(*columns)])

    return pandas_udf(of_columns, "array<string>")(*texts)


def likenesses(first: Column, second: Column) -> Column:
    """`likeness` of two fingerprint columns."""

    def of_pairs(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64")

    return pandas_udf(of_pairs, "double")(first, second)
