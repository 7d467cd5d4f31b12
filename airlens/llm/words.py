"""Remembering what was computed for a word, for whole batches of words at once.

Most words of a corpus repeat, so operators that do something costly for a word
do it once per worker. `cut` finds the words of a batch of texts, `WordRows`
numbers them by a 64-bit hash and `Lists` holds a list of values for each
number. All three work on flat NumPy arrays: a word costs a few dozen bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from airlens.llm.text import SpanHashes, byte_table

WHITE = ~byte_table(" \t\n\r\x0b\x0c")
_PUNCTUATION = ~byte_table(".,;:!?")
_ASCII_ALNUM = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
_ASCII_ALNUM[128:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space outside ASCII."""
    a, b, c = (data[np.maximum(at - k, 0)].astype(np.int32) for k in (3, 2, 1))
    long = a << 16 | b << 8 | c
    general = (long >= 0xE28080) & (long <= 0xE2808A)
    return general | np.isin(long, (0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080)) | (
        (b == 0xC2) & ((c == 0x85) | (c == 0xA0))
    )


class Cut:
    """Texts cut in front of white space that follows another character; joined, the parts are the texts.

    `data` holds all texts in UTF-8; part k is data[starts[k]:ends[k]] and text i
    has the parts first[i] to first[i + 1]. With `punctuation`, a text is also
    cut between a letter or digit and one of .,;:!? With `before`, only runs
    that begin with one of those characters count as white space to cut at.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, punctuation: bool = False, before: str | None = None):
        texts = texts.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.data, self.offsets = _LOWER[data] if lower else data, offsets - offsets[0]
        begins = np.zeros(len(data) + 1, bool)
        if len(data):
            white = WHITE[data]
            opens = white if before is None else ~byte_table(before)[data]
            np.logical_and(opens[1:], ~white[:-1], out=begins[1:-1])
            if punctuation:
                marks = np.flatnonzero(_PUNCTUATION[data[1:]]) + 1
                last, lead = data[marks - 1], data[np.maximum(marks - 2, 0)]
                # Two-byte characters that begin with C3 are letters, but for the signs of multiplication and division.
                letter = _ASCII_ALNUM[last] | ((lead == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7))
                begins[marks[letter]] = True
            wide = np.flatnonzero(begins[1:-1] & (data[:-1] >= 0x80)) + 1
            begins[wide[_after_wide_space(data, wide)]] = False
        begins[self.offsets] = True
        begins[-1] = False
        self.starts = np.flatnonzero(begins)
        self.ends = np.append(self.starts[1:], len(data))[: len(self.starts)]
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """A hash of every part, never 0."""
        return SpanHashes(self.data).of(self.starts, self.ends) | np.uint64(1)

    def part(self, k: int) -> bytes:
        return self.data[self.starts[k] : self.ends[k]].tobytes()


class WordRows:
    """Numbers 0, 1, ... for 64-bit hashes other than 0, in a table of 2**bits places that is at most three quarters full."""

    def __init__(self, bits: int = 21):
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.rows = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)
        self.used = 0

    @property
    def room(self) -> int:
        return 3 * len(self.keys) // 4 - self.used

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for unknown ones."""
        place = (hashes >> self.shift).astype(np.int64)
        there = self.keys[place]
        rows = np.where(there == hashes, self.rows[place], -1)
        open_ = np.flatnonzero((there != hashes) & (there != 0))
        while len(open_):
            place[open_] = (place[open_] + 1) & self.mask
            there = self.keys[place[open_]]
            hit = there == hashes[open_]
            rows[open_[hit]] = self.rows[place[open_[hit]]]
            open_ = open_[~hit & (there != 0)]
        return rows

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct new hashes in the order given."""
        place, open_ = (hashes >> self.shift).astype(np.int64), np.arange(len(hashes))
        while len(open_):
            free = open_[self.keys[place[open_]] == 0]
            self.keys[place[free]] = hashes[free]
            won = free[self.keys[place[free]] == hashes[free]]
            self.rows[place[won]] = self.used + won
            open_ = open_[self.keys[place[open_]] != hashes[open_]]
            place[open_] = (place[open_] + 1) & self.mask
        self.used += len(hashes)


class Lists:
    """A growing sequence of lists of numbers, stored end to end."""

    def __init__(self, kind=np.uint32):
        self.values, self.starts = np.empty(1 << 16, kind), np.zeros(1 << 16, np.int64)
        self.count = 0

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        """Append lists of the given sizes, whose values follow one another."""
        end = int(self.starts[self.count])
        self.values = _grown(self.values, end + len(values))
        self.starts = _grown(self.starts, self.count + len(sizes) + 1)
        self.values[end : end + len(values)] = values
        self.starts[self.count + 1 : self.count + len(sizes) + 1] = end + np.cumsum(sizes)
        self.count += len(sizes)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of the given rows, end to end, and where each begins, with the total as a last entry."""
        starts = self.starts[rows]
        ends = np.concatenate([[0], np.cumsum(self.starts[rows + 1] - starts)])
        return self.values[np.repeat(starts - ends[:-1], np.diff(ends)) + np.arange(ends[-1])], ends


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    larger = np.empty(max(size, 3 * len(array) // 2), array.dtype)
    larger[: len(array)] = array
    return larger


def first_of_each(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions of one occurrence of each hash whose row is unknown."""
    new = np.flatnonzero(rows < 0)
    return new[np.unique(hashes[new], return_index=True)[1]]
