"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Exact rules find what is written in the usual way. A semi-Markov conditional
random field adds what they miss: numbers with a mistyped digit or in other
groupings, phone numbers without a plus sign, addresses with "(at)" and "dot".
It scores whole candidate spans by features of the span (how many digits in which
groups, its separators, check digit, neighbours), and dynamic programming over
spans of bounded length chooses boundaries and kinds together: the set of spans
that don't overlap with the highest total score.

The field is trained on passages of the documents themselves. What the exact
rules find there is rewritten in other ways and serves as examples; made-up
numbers of other kinds (dates, digests, book numbers) serve as counterexamples.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.text import slices

KINDS = ("email", "ip", "card", "phone")
SEED = 5
SPANS = "array<struct<kind:string,start:long,end:long,exact:boolean>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (d > "4") for d in even)) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all that the exact rules find, by kind and start; different kinds may overlap."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


# Where a candidate can be: seven digits with little between them, or a sign or word for "at".
PLACE = re.compile(r"[0-9](?:[ ().+-]{0,3}[0-9]){6,}|@|[(\[]\s?at\s?[)\]]|\sat\s(?=[\w-]+\sdot\s)", re.I)
AT = r"\s?[(\[]\s?at\s?[)\]]\s?|\s?@\s?|\sat\s"
DOT = r"\s?[(\[]\s?dot\s?[)\]]\s?|\sdot\s|\."
TOKEN = re.compile(rf"(?P<at>{AT})|(?P<dot>{DOT})|(?P<digits>[0-9]+)|(?P<letters>[^\W0-9_]+)|(?P<space>\s+)|(?P<sign>.)", re.I | re.S)
# A span has at most this many tokens, and reaches this far from its "at".
MOST_TOKENS = 24
REACH = 64


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of a text that can hold candidates; others need no search."""
    start = end = None
    for m in PLACE.finditer(text):
        reach = 4 if m[0][0].isdigit() else REACH
        a, b = max(m.start() - reach, 0), min(m.end() + reach, len(text))
        if end is not None and a <= end:
            end = max(b, end)
            continue
        if end is not None:
            yield start, end
        start, end = a, b
    if end is not None:
        yield start, end


def candidates(text: str) -> list[tuple[int, int, bool, list[str]]]:
    """Spans of a passage that may be personal data: start, end, whether it is an address, and features."""
    tokens = [(m.lastgroup, m.start(), m.end()) for m in TOKEN.finditer(text)]

    def side(k: int, step: int) -> str:
        """The two tokens next to a span: what they are, or the sign itself."""
        near = [tokens[p] for p in (k, k + step) if 0 <= p < len(tokens)]
        return "".join(kind[0] if kind in ("digits", "letters", "space") else text[a:b].strip()[:1] for kind, a, b in near[:2]) or "end"

    found = []
    for i, (kind, start, _) in enumerate(tokens):
        if kind == "at":
            found += _addresses(text, tokens, i, side)
        if kind != "digits" and text[start] not in "+(":
            continue
        groups, signs = [], set()
        for j in range(i, min(i + MOST_TOKENS, len(tokens))):
            kind, a, b = tokens[j]
            if kind == "digits":
                groups.append(text[a:b])
                digits = "".join(groups)
                if len(digits) > 19:
                    break
                if len(digits) >= 7:
                    form = [f"digits {len(digits)}", "form " + "-".join(str(len(g)) for g in groups), "signs " + "".join(sorted(signs))]
                    octets = len(groups) == 4 and signs == {"."} and all(len(g) <= 3 and int(g) <= 255 for g in groups)
                    checks = [f"octets {octets}", f"check digit {len(digits) >= 16 and luhn(digits)}", f"first {text[start] if groups[0][0] != text[start] else groups[0][:2]}"]
                    found.append((start, b, False, [*form, *checks, "left " + side(i - 1, -1), "right " + side(j + 1, 1)]))
            elif b - a == 1 and text[a] in " ().+-":
                signs.add(text[a])
            else:
                break
    return found


def _addresses(text: str, tokens: list, at: int, side) -> list[tuple[int, int, bool, list[str]]]:
    """Every e-mail address that an "at" can belong to."""
    sign = text[tokens[at][1] : tokens[at][2]].strip().lower()
    starts, ends, dots, words = [], [], 0, 0
    for i in range(at - 1, max(at - MOST_TOKENS // 2, -1), -1):
        kind, a, b = tokens[i]
        if kind in ("digits", "letters") and text[a:b].isascii():
            starts.append(i)
        elif b - a > 1 or text[a] not in "._%+-":
            break
    for j in range(at + 1, min(at + MOST_TOKENS // 2, len(tokens))):
        kind, a, b = tokens[j]
        if kind == "dot":
            dots, words = dots + 1, words + (b - a > 1)
        elif kind in ("digits", "letters") and text[a:b].isascii():
            if dots and tokens[j - 1][0] == "dot":
                ends.append((j, [f"dots {min(dots, 4)}", f"spelled {min(words, 1)}", f"last {kind} {min(b - a, 8)}", "right " + side(j + 1, 1)]))
        elif text[a:b] != "-":
            break
    return [
        (tokens[i][1], tokens[j][2], True, ["at " + sign, "left " + side(i - 1, -1), *features])
        for i in starts for j, features in ends
    ]


@dataclass(frozen=True)
class SpanModel:
    """Weights of each feature for each kind; the feature "" counts for every span."""

    weights: dict[str, np.ndarray]

    def scored(self, text: str) -> list[tuple[int, int, int, float]]:
        """Candidates of a passage as start, end, number of the kind and score, by end."""
        rows = []
        for start, end, address, features in candidates(text):
            total = self.weights[""] + sum(self.weights[f] for f in features if f in self.weights)
            rows += [(start, end, k, float(total[k])) for k in ((0,) if address else (1, 2, 3))]
        return sorted(rows, key=lambda r: r[1])

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """The spans of a passage with the highest total score."""
        best, ends = [(0.0, None)], [0]
        for start, end, kind, score in self.scored(text):
            before = best[_at(ends, start)]
            if before[0] + score > best[-1][0]:
                if ends[-1] != end:
                    ends.append(end)
                    best.append(None)
                best[-1] = before[0] + score, (kind, start, end, before)
        spans, state = [], best[-1]
        while state[1]:
            kind, start, end, state = state[1]
            spans.append((KINDS[kind], start, end))
        return spans[::-1]


def _at(ends: list[int], place: int) -> int:
    """The last entry of ascending `ends` that is at most `place`."""
    k = len(ends) - 1
    while ends[k] > place:
        k -= 1
    return k


def _chances(spans: list[tuple[int, int, int]], scores: np.ndarray) -> tuple[np.ndarray, float]:
    """Probability of each span, by forward-backward over all sets of spans that don't overlap, and the log of their sum."""
    places = sorted({0, *(p for s in spans for p in s[:2])})
    number = {p: k for k, p in enumerate(places)}
    into, out = [[] for _ in places], [[] for _ in places]
    for k, (start, end, _) in enumerate(spans):
        into[number[end]].append((number[start], k))
        out[number[start]].append((number[end], k))
    forward, backward = np.zeros(len(places)), np.zeros(len(places))
    for p in range(1, len(places)):
        forward[p] = np.logaddexp.reduce([forward[p - 1], *(forward[a] + scores[k] for a, k in into[p])])
    for p in range(len(places) - 2, -1, -1):
        backward[p] = np.logaddexp.reduce([backward[p + 1], *(backward[b] + scores[k] for b, k in out[p])])
    ends = np.array([(number[a], number[b]) for a, b, _ in spans])
    return np.exp(forward[ends[:, 0]] + scores + backward[ends[:, 1]] - forward[-1]), float(forward[-1])


# Made-up examples of each kind, for corpora that hold none, and other text of the same look. 9 stands for any digit.
EXAMPLES = {
    "email": "ann.lee@mail.example.org", "ip": "192.168.110.27", "card": "4539148803436467", "phone": "+1 (499) 555-6503",
}
OTHERS = (
    "2099-99-99 19:99:99", "209999999999", "978-9-99-999999-9", "9999999", "#999999999", "3.9999999999", "9 999 999 999",
    "10 11 12 13 14 15 16", "99999-99999", "1.9.9-99999999", "0x99999999", "99999999999999999999999", "a99f99999999e9b99999999d",
    "9 pieces @ 9.99 each", "@ann said. Then", "root@host", "we met at home. Later", "99.99.2099 99.99.2099", "v9.9.9.9999999",
)


def _rewritten(kind: str, span: str, rng: random.Random) -> str:
    """The same kind of data as another writer might put it."""
    digits = "".join(c if rng.random() < 0.5 else rng.choice("0123456789") for c in span if c.isdigit())
    if kind == "email":
        name, domain = span.split("@")
        dot = rng.choice((".", ".", " dot ", " (dot) "))
        return name + rng.choice(("@", "@", " (at) ", "[at]", " at ", " @ ")) + domain.replace(".", dot)
    if kind == "card":
        return rng.choice(("", "", " ", "-")).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    if kind == "phone":
        country, area, first, last = digits[:-10] or "1", digits[-10:-7], digits[-7:-4], digits[-4:]
        forms = ("+{0} ({1}) {2}-{3}", "({1}) {2}-{3}", "{1}-{2}-{3}", "{1}.{2}.{3}", "+{0} {1} {2} {3}", "+{0}{1}{2}{3}")
        return rng.choice(forms).format(country, area, first, last)
    return ".".join(str(rng.randint(0, 255)) for _ in range(4))


def learn(docs: DataFrame, rows: int = 2_000) -> SpanModel:
    """Fit on at most `rows` passages of the documents with exact finds, drawn by a seeded hash, and made-up ones."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text[a:b] for text in part["text"].to_pylist() if text for a, b in passages(text) if b - a < 1000]
                yield pa.RecordBatch.from_arrays([pa.array([t for t in texts if exact_spans(t)], pa.string())], ["passage"])

    drawn = docs.select("text").mapInArrow(found, "passage string").orderBy(F.xxhash64(F.lit(SEED), "passage"), "passage").limit(rows)
    rng = random.Random(SEED)
    texts = [row.passage for row in drawn.collect()] + [f"to {example} or" for example in EXAMPLES.values() for _ in range(100)]
    examples = []
    for text in texts:
        made, gold, last = "", [], 0
        for kind, start, end in sorted(exact_spans(text), key=lambda s: s[1]):
            if start >= last:
                made += text[last:start]
                new = _rewritten(kind, text[start:end], rng)
                gold.append((len(made), len(made) + len(new), KINDS.index(kind)))
                made, last = made + new, end
        examples.append((made + text[last:], gold))
    for k in range(len(texts)):
        other = re.sub("9", lambda _: rng.choice("0123456789"), OTHERS[k % len(OTHERS)])
        examples.append((rng.choice(("", "on ", "(", "is: ")) + other + rng.choice(("", " and", ").", ", so")), []))
    rng.shuffle(examples)
    return _fit(examples)


def _fit(examples: list[tuple[str, list]], passes: int = 8, support: int = 5, decay: float = 1e-3) -> SpanModel:
    """Stochastic gradient ascent (Adagrad) on the probability of the marked spans of each passage."""
    seen = [(candidates(text), set(gold)) for text, gold in examples]
    counts = Counter(f for spans, _ in seen for f in {f for s in spans for f in s[3]})
    number = {"": 0} | {f: k for k, f in enumerate(sorted(f for f, n in counts.items() if n >= support), 1)}
    prepared = []
    for spans, gold in seen:
        rows = [((a, b, k), [0, *(number[f] for f in features if f in number)]) for a, b, address, features in spans for k in ((0,) if address else (1, 2, 3))]
        keys = [key for key, _ in rows]
        # Something near the rules but not marked, or marked but no candidate, tells nothing.
        if rows and gold <= set(keys):
            owner = np.repeat(np.arange(len(rows)), [len(f) for _, f in rows])
            feature = np.concatenate([f for _, f in rows])
            kind = np.array([k for _, _, k in keys])
            prepared.append((keys, owner, feature * len(KINDS) + kind[owner], np.array([key in gold for key in keys])))
    weights, squares = np.zeros(len(number) * len(KINDS)), np.full(len(number) * len(KINDS), 1e-2)
    for _ in range(passes):
        for keys, owner, slot, truth in prepared:
            chance, _ = _chances(keys, np.bincount(owner, weights[slot], len(keys)))
            used, place = np.unique(slot, return_inverse=True)
            gradient = np.bincount(place, (truth - chance)[owner]) - decay * weights[used]
            squares[used] += gradient**2
            weights[used] += 0.3 * gradient / np.sqrt(squares[used])
    table = weights.reshape(-1, len(KINDS))
    return SpanModel({f: table[k] for f, k in number.items()})


def all_spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """Exact finds and what the model adds beside them, by kind and start, each with whether it is exact."""
    spans = [(*span, True) for span in exact_spans(text)]
    taken = sorted((a, b) for _, a, b, _ in spans)
    for start, end in passages(text):
        near = [(a, b) for a, b in taken if a < end and b > start] if taken else []
        for kind, a, b in model.find(text[start:end]):
            a, b = a + start, b + start
            if not any(x < b and y > a for x, y in near):
                spans.append((kind, a, b, False))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal(docs: DataFrame, model: SpanModel) -> DataFrame:
    """doc_id and SPANS: each span's kind, start, end (characters, end exclusive) and whether an exact rule found it.

    Null and empty texts have no spans. Every row of `docs` gives one row, also
    if it repeats; columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [all_spans(text or "", model) for text in part["text"].to_pylist()]
                columns = [pa.array(c, k) for c, k in zip(zip(*[s for own in found for s in own]) if any(found) else [()] * 4, (pa.string(), pa.int64(), pa.int64(), pa.bool_()))]
                structs = pa.StructArray.from_arrays(columns, ["kind", "start", "end", "exact"])
                spans = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), structs)
                yield pa.RecordBatch.from_arrays([part["doc_id"], spans], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, spans {SPANS}")
