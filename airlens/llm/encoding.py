"""Encoding texts with a stored tokenizer, remembering the ids of words already seen.

Running a byte-pair encoder over every occurrence of every word is what costs
time; most words repeat. A text is therefore cut in front of each run of white
space that follows another character, and between a letter and punctuation. The
pre-tokenizers of the supported files never join characters across such a cut,
so encoding the parts one by one gives the ids of the whole text, and each
distinct part is encoded once per worker.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from airlens.llm.words import Cut, Lists, WordRows, first_of_each

# Byte-level tokenizers write a byte as the character of that code where it is printable, else as the next one from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SYMBOLS = {byte: 256 + k for k, byte in enumerate(sorted({*range(256)} - PRINTABLE))}


class WordEncoder:
    """Encodes texts to ids. It remembers up to 1.5 million parts with `ids` ids in all, then starts anew."""

    def __init__(self, path: str, ids: int = 8_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # names of control tokens in a text are plain text
        self.tokenizer.model._resize_cache(0)  # its own cache only slows down words that are all new
        probe = self.tokenizer.encode
        self.drops_white = not probe("\n ", add_special_tokens=False).ids
        self.drops_case = probe("A", add_special_tokens=False).ids == probe("a", add_special_tokens=False).ids
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.rows, self.ids, self.limit = WordRows(), Lists(self.kind), ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin, with the total last; a null text has none."""
        cut = Cut(texts, lower=self.drops_case, punctuation=True)
        hashes = cut.hashes()
        rows = self.rows.find(hashes)
        new = first_of_each(hashes, rows)
        if len(new):
            if len(new) > self.rows.room or self.ids.starts[self.ids.count] > self.limit:
                self.rows, self.ids = WordRows(max(21, (2 * len(hashes)).bit_length())), Lists(self.kind)
                new = np.unique(hashes, return_index=True)[1]
            found = self._encode_parts([cut.part(k).decode() for k in new.tolist()])
            self.ids.extend(np.fromiter(chain.from_iterable(found), self.kind), np.fromiter(map(len, found), np.int64))
            self.rows.add(hashes[new])
            rows = self.rows.find(hashes)
        ids, ends = self.ids.take(rows)
        return ids.astype(np.uint32), ends[cut.first]

    def _symbols(self, part: str) -> str | None:
        """A word of letters as the byte symbols that the model merges; None for anything the tokenizer must cut first."""
        if part.isascii() and part.isalpha():
            return part
        word = part.lstrip(" \t\n\r") if self.drops_white else part.removeprefix(" ")
        if not word.isalpha() or not is_normalized("NFC", word):
            return None
        if self.drops_case:
            if "Σ" in word:  # sigma is lower-cased by its place in the word
                return None
            word = word.lower()
            if not word.isalpha():  # a few letters become two characters
                return None
        spaced = part[0] == " " and not self.drops_white
        return (" " * spaced + word).encode().decode("latin-1").translate(SYMBOLS)

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        """The ids of each part; plain words skip the tokenizer's own cutting."""
        merge = self.tokenizer.model.tokenize
        plain = [self._symbols(part) for part in parts]
        found = [[t.id for t in merge(word)] if word else None for word in plain]
        rest = [part for part, word in zip(parts, plain) if not word]
        others = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False) if rest else [])
        return [next(others).ids if ids is None else ids for ids in found]


def with_end(ids: np.ndarray, at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Encoded texts with `end_id` after each of them."""
    return np.insert(ids, at[1:], end_id), at + np.arange(len(at))


@cache
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    return WordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
