"""Search for short licence notices, tolerating typing errors.

A notice with up to k errors allowed is cut into k + 1 parts; wherever it stands
with at most k edits, one part stands there unchanged. One pass finds all parts
of all notices, and only around those places the notice itself is matched with
a bound on insertions, deletions and substitutions.

Texts are searched as their words in lower case with single spaces between, so
case, punctuation and line breaks don't hide a notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from airlens.llm.text import ALPHANUMERIC


@dataclass(frozen=True)
class Notice:
    phrase: str
    label: str
    errors: int


# Exact wordings that always carry their label.
BASE = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

NOTICES = (
    Notice("cc by", "cc-by", 0),
    Notice("general public license", "gpl", 2),
    Notice("all rights reserved", "reserved", 2),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("apache license", "apache", 1),
    Notice("mit license", "mit", 0),
    Notice("mit licence", "mit", 0),
    Notice("mozilla public license", "mpl", 2),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
)

FOUND = pa.struct(
    [
        ("phrase", pa.string()),
        ("label", pa.string()),
        ("word", pa.int64()),
        ("matched", pa.string()),
        ("errors", pa.int64()),
        ("likeness", pa.float64()),
    ]
)
FOUND_SQL = "struct<phrase:string,label:string,word:long,matched:string,errors:long,likeness:double>"

_TO_WORDS = bytes(c + 32 * (65 <= c <= 90) if ALPHANUMERIC[c] else 32 for c in range(256))


class NoticeSearch:
    """Finds notices in texts; built once per worker."""

    def __init__(self, notices: tuple[Notice, ...]):
        import ahocorasick
        import regex

        self.notices = notices
        self.patterns = [
            regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(n.phrase)}){{e<={n.errors}}}(?![^ ])") for n in notices
        ]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for k, notice in enumerate(notices):
            size, parts = len(notice.phrase), notice.errors + 1
            cuts = [size * p // parts for p in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice.phrase[a:b], []).append((k, b))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, places)
        self.seeds.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[dict]]:
        """The number of words, and the notices in order of place; each place of a phrase is given once."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
        plain = b" ".join(words).decode("utf-8", "surrogatepass")
        spans = {}
        for last, places in self.seeds.iter(plain):
            for k, end in places:
                notice, start = self.notices[k], last + 1 - end
                # One character more lets the pattern see that a word ends.
                stop = start + len(notice.phrase) + notice.errors + 1
                match = self.patterns[k].search(plain, max(0, start - notice.errors), min(stop, len(plain)))
                if match:
                    spans[match.start(), k] = match
        found, word, at = [], 0, 0
        for (start, k), match in sorted(spans.items()):
            notice, errors = self.notices[k], sum(match.fuzzy_counts)
            word, at = word + plain.count(" ", at, start), start
            found.append(
                {
                    "phrase": notice.phrase,
                    "label": notice.label,
                    "word": word,
                    "matched": match.group(),
                    "errors": errors,
                    "likeness": 1 - errors / len(notice.phrase),
                }
            )
        return len(words), found


@cache
def _search(notices: tuple[Notice, ...]) -> NoticeSearch:
    return NoticeSearch(notices)


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """doc_id, n_words and notices (an array, empty if none) for every row of `docs`.

    Each notice tells its phrase and label, the number of its first word (from 0),
    the words matched, their edits against the phrase and a likeness of 0 to 1.
    Null texts have no words. Only doc_id and text are read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _search(notices)
        for batch in batches:
            found = [search.find(text.as_py()) for text in batch["text"]]
            counts, places = zip(*found) if found else ((), ())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(places, pa.list_(FOUND))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "notices"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, n_words long, notices array<{FOUND_SQL}>")
