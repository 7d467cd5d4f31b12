"""Fast passes over the words of many texts at once.

The operators read texts as UTF-8 bytes in Arrow batches. `slices` cuts a batch
into runs of rows of about a megabyte, so a task's memory follows the longest
text and not the batch. `Words` finds all words of such a run with NumPy and
gives each a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_table(separators: str) -> np.ndarray:
    """For each byte value, whether it belongs to a word; `separators` lists the ASCII characters that don't."""
    table = np.ones(256, bool)
    table[[ord(c) for c in separators]] = False
    return table


# White space of the ASCII range, which bytes.split() uses too.
NOT_SPACE = byte_table(" \t\n\r\x0b\x0c")
# Digits, letters and everything outside ASCII.
ALPHANUMERIC = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about `limit` bytes of text each; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, A-Z in lower case, with a line break before, between and after them.

    Also returns where each text begins and, as a last entry, where the next one would. Nulls are empty.
    """
    texts = column.fill_null("").cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    return _LOWER[data], np.cumsum([1, *(len(t) + 1 for t in texts)])


@cache
def _powers(inverse: bool, bits: int) -> np.ndarray:
    """Powers of the hash base (or its inverse) modulo 2**64, for 2**bits positions."""
    factors = np.full(1 << bits, _INVERSE if inverse else _BASE)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class SpanHashes:
    """64-bit hashes of any spans of an array of bytes, equal for equal bytes wherever they stand.

    A running sum of byte times power of position gives every span's sum by one
    subtraction; multiplying by the inverse power of its start removes the position.
    """

    def __init__(self, data: np.ndarray):
        self.bits = max(21, len(data).bit_length())  # one table of powers serves nearly all
        self.running = np.zeros(len(data) + 1, np.uint64)
        terms = (data.astype(np.uint64) + np.uint64(1)) * _powers(False, self.bits)[: len(data)]
        np.cumsum(terms, out=self.running[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.running[ends] - self.running[starts]) * _powers(True, self.bits)[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


class Words:
    """The words of a run of texts: starts and ends in `data`, hashes, and the text each belongs to."""

    def __init__(self, column: pa.Array, member: np.ndarray):
        self.data, self.offsets = utf8(column)
        inside = member[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def owner(self) -> np.ndarray:
        """For each word, the row of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return SpanHashes(self.data).of(self.starts, self.ends)


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of a per-word value over each text, in double precision."""
    running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return running[first[1:]] - running[first[:-1]]
