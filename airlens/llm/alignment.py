"""Which tokens of two tokenizers cover the same text.

Both id lists of a text are given the byte offsets at which their tokens end. An
offset at which tokens of both end closes a group: the group's tokens of one side
cover the same bytes as those of the other and are linked with each other. Such
links tell, over a whole corpus, which ids of one vocabulary stand for which of
the other.

Neither tokenizer joins characters across the beginning of a run of spaces or a
line break that follows another character, so both end a token there. Texts are
cut at these places and every distinct part is aligned once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.encoding import SYMBOLS, encoder
from airlens.llm.text import slices, sum_by_text
from airlens.llm.words import Cut, Lists, WordRows, first_of_each

SPACE = "▁"
# A pair of ids is one number: the first tokenizer's id times this, plus the second's.
PAIR = 1 << 24
# Pairs that a task counts before it passes the counts on.
HELD_PAIRS = 1_000_000
# Most pairs whose counts are sent to every worker (17 bytes each); beyond that they are joined.
BROADCAST_PAIRS = 4_000_000

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, links array<int>"
)


def align(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """Where the groups of two token sequences end in each, given the offsets at which tokens end."""
    index_a, index_b = (dict(zip(ends, range(1, len(ends) + 1))) for ends in (ends_a, ends_b))
    common = sorted(index_a.keys() & index_b.keys())
    return [index_a[end] for end in common], [index_b[end] for end in common]


class Vocabulary:
    """The bytes of each id of a tokenizer, and the id in decimal with what can follow it."""

    def __init__(self, tokens: list[bytes], last: str):
        self.bytes, self.text = Lists(np.uint8), Lists(np.uint8)
        self.sizes = np.fromiter(map(len, tokens), np.int64)
        self.bytes.extend(np.frombuffer(b"".join(tokens), np.uint8), self.sizes)
        written = [f"{k}{mark}".encode() for mark in ("," + last) for k in range(len(tokens))]
        self.text.extend(np.frombuffer(b"".join(written), np.uint8), np.fromiter(map(len, written), np.int64))


class Aligner:
    """Aligns a byte-level tokenizer file (a) with a sentencepiece model (b), remembering up to 700,000 parts."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.encoder, self.model = encoder(path_a), SentencePieceProcessor(model_file=path_b)
        byte_of = {chr(symbol): byte for byte, symbol in SYMBOLS.items()}
        tokens = sorted(self.encoder.tokenizer.get_vocab(with_added_tokens=True).items(), key=lambda t: t[1])
        self.a = Vocabulary([bytes(byte_of.get(c, ord(c) & 255) for c in token) for token, _ in tokens], "|")
        pieces = [self.model.id_to_piece(k) for k in range(self.model.vocab_size())]
        self.b = Vocabulary(
            [bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else p.replace(SPACE, " ").encode() for k, p in enumerate(pieces)], ";"
        )
        # Only where no piece reaches over the beginning of a word or from a letter to punctuation can texts be cut.
        self.cuts = all(re.fullmatch(f"{SPACE}*[^{SPACE}\n]*", p) and not re.search("[0-9A-Za-zÀ-ÿ][.,;:!?]", p) for p in pieces)
        self.clear()

    def clear(self, bits: int = 20) -> None:
        self.rows, self.counts, self.groups = WordRows(bits), Lists(np.int32), []
        self.pairs, self.links = Lists(np.int64), Lists(np.int32)

    def _encode_b(self, parts: list[str]) -> list[list[int]]:
        """The model puts a space before every text. A part without one is encoded after a letter, which stays apart."""
        found = self.model.encode([part[1:] if part[0] == " " else "a" + part for part in parts], num_threads=1)
        lone = [self.model.piece_to_id(SPACE)]  # the model puts none before an empty text
        return [(ids or lone) if part[0] == " " else ids[1:] for part, ids in zip(parts, found)]

    def _learn(self, parts: list[bytes]) -> None:
        """Align new parts, all in one go, as both tokenizers end a token with each. n_a is 0 where one does not give its bytes back."""
        words = [part.decode() for part in parts]
        lists = self.encoder._encode_parts(words), self._encode_b(words)
        sizes = np.fromiter(map(len, parts), np.int64)
        exact = np.ones(len(parts), bool)
        for ids, known in zip(lists, (self.a, self.b)):
            given = known.bytes.take(np.fromiter((k for own in ids for k in own), np.int64))[0].tobytes()
            ends = np.cumsum([0, *(int(known.sizes[own].sum()) for own in ids)]).tolist()
            exact &= np.fromiter((given[x:y] == part for x, y, part in zip(ends, ends[1:], parts)), bool, len(parts))
        (ids_a, n_a), (ids_b, n_b) = (
            (np.fromiter((k for own, ok in zip(ids, exact) if ok for k in own), np.int64), np.fromiter(map(len, ids), np.int64) * exact)
            for ids in lists
        )
        ends_a, ends_b = align(np.cumsum(self.a.sizes[ids_a]).tolist(), np.cumsum(self.b.sizes[ids_b]).tolist())
        in_a, in_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)  # tokens of each group
        groups = np.arange(len(in_a))
        group_a, group_b = np.repeat(groups, in_a), np.repeat(groups, in_b)
        part_of_a = np.repeat(np.arange(len(parts)), n_a)
        part_of_group = part_of_a[np.array(ends_a, np.int64) - 1]

        # Every token of a group's first side with every one of its second.
        mates = in_b[group_a]
        first_mate = (np.array(ends_b, np.int64) - in_b)[group_a]
        place = np.arange(mates.sum()) - np.repeat(np.cumsum(mates) - mates, mates)
        pairs = np.repeat(ids_a, mates) * PAIR + ids_b[np.repeat(first_mate, mates) + place]
        part_of_pair = np.repeat(part_of_a, mates)
        order = np.lexsort((pairs, part_of_pair))
        pairs, part_of_pair = pairs[order], part_of_pair[order]
        heads = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(part_of_pair, prepend=-1) != 0))
        held = np.bincount(part_of_pair[heads], minlength=len(parts))
        self.pairs.extend(pairs[heads], held)
        self.links.extend(np.diff(np.append(heads, len(pairs))), held)

        # The groups as text: ids of the first side, then of the second, each with the mark that follows it.
        last_a, last_b = (np.diff(group, append=-1) != 0 for group in (group_a, group_b))
        in_order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        texts = [known.text.take(ids + last * len(known.sizes)) for known, ids, last in ((self.a, ids_a, last_a), (self.b, ids_b, last_b))]
        both = Lists(np.uint8)
        for text, at in texts:
            both.extend(text, np.diff(at))
        text, at = both.take(in_order)
        text, at = text.tobytes(), at[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
        self.groups += [text[x:y] for x, y in zip(at, at[1:])]
        counts = [n_a, n_b, np.bincount(part_of_group, minlength=len(parts)), np.bincount(part_of_a, mates, len(parts))]
        self.counts.extend(np.stack(counts, axis=1).ravel(), np.full(len(parts), 4))

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The row of every part of the texts, and where each text's begin. Texts without tokens have no parts."""
        spaced = pa.array([" " + t if t else "" for t in texts.to_pylist()], pa.large_string())
        cut = Cut(spaced, punctuation=self.cuts, before=" \n" if self.cuts else "")
        hashes = cut.hashes()
        rows = self.rows.find(hashes)
        new = first_of_each(hashes, rows)
        if len(new):
            if len(new) > self.rows.room or self.pairs.starts[self.pairs.count] > 8_000_000:
                self.clear(max(20, (2 * len(hashes)).bit_length()))
                new = np.unique(hashes, return_index=True)[1]
            self._learn([cut.part(k) for k in new.tolist()])
            self.rows.add(hashes[new])
            rows = self.rows.find(hashes)
        counts, first = np.diff(cut.first), cut.first
        broken = np.bincount(np.repeat(np.arange(len(counts)), counts), self.counts.values[4 * rows] == 0, len(counts)) > 0
        if broken.any():
            rows = rows[~np.repeat(broken, counts)]
            first = np.concatenate([[0], np.cumsum(np.where(broken, 0, counts))])
        return rows, first

    def linked(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct pairs, how many links of the text each stands for, and where a text's pairs begin."""
        texts = len(first) - 1
        words, times = _summed(np.repeat(np.arange(texts), np.diff(first)) * self.counts.count + rows, None)
        text, rows = np.divmod(words, max(self.counts.count, 1))
        (pairs, at), (links, _) = self.pairs.take(rows), self.links.take(rows)
        size = np.diff(at)
        known = np.sort(pairs)
        known = known[np.diff(known, prepend=-1) != 0]
        keys = np.repeat(text, size) * len(known) + np.searchsorted(known, pairs)
        keys, links = _summed(keys, links * np.repeat(times, size))
        return known[keys % max(len(known), 1)], links, np.searchsorted(keys, np.arange(texts + 1) * len(known))


def _summed(keys: np.ndarray, values: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of each one's values, or how often it occurs."""
    if values is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    if values is None:
        return keys[heads], np.diff(np.append(heads, len(keys)))
    return keys[heads], np.add.reduceat(values, heads) if len(heads) else values


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of two tokenizer files, loaded once per worker process."""
    return Aligner(path_a, path_b)


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align every text: an ALIGNED row for each row of `docs`, to be stored for the functions below.

    n_links counts the linked pairs of tokens; `pairs` lists the distinct pairs
    of ids among them and `links` how often each occurs. Null and empty texts,
    and texts that a tokenizer does not give back byte by byte, have zeros, an
    empty hash and no pairs. Repeated rows are aligned each for itself, other
    columns of `docs` are ignored and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                known = aligner(path_a, path_b)
                rows, first = known.read(part["text"])
                counts = known.counts.values[: 4 * known.counts.count].reshape(-1, 4)[rows]
                groups, at = list(map(known.groups.__getitem__, rows.tolist())), first.tolist()
                digests = [sha256(b"".join(groups[x:y])[:-1]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]
                pairs, links, ends = known.linked(rows, first)
                columns = [part["row"], part["doc_id"], *(pa.array(sum_by_text(c, first).astype(np.int64)) for c in counts.T), pa.array(digests, pa.string())]
                columns += [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (pairs, links.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in ALIGNED.split(", ")])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For every linked pair of ids, the number of documents that hold it: pair, docs, best.

    `best` marks the pairs with the highest count of their first id, ties
    included. Counts are added up in each task before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            pairs, docs = _summed(batch["pairs"].flatten().to_numpy(), None)
            held = _summed(np.concatenate([held[0], pairs]), np.concatenate([held[1], docs]))
            if len(held[0]) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["pair", "docs"])
                held = np.empty(0, np.int64), np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["pair", "docs"])

    counts = aligned.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    own = Window.partitionBy(F.floor(F.col("pair") / PAIR))  # at most as many rows as the second vocabulary has ids
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(own))


def with_counts(aligned: DataFrame, counts: DataFrame, most: int = BROADCAST_PAIRS) -> DataFrame:
    """Stored ALIGNED rows with n_best and count_sum in place of row, pairs and links.

    `counts` is a stored table of `pair_counts`. n_best is the number of links
    whose ids are a best pair, count_sum adds up the document counts of all
    links. With more than `most` pairs, counts are joined to the documents'
    pairs instead of being sent to every worker.
    """
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    if counts.count() > most:
        held = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("n"))))
        sums = held.join(counts, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum")
        )
        summed = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
        return aligned.drop("pairs", "links").join(sums, "row", "left").select(*kept, *summed, "groups_sha256")
    table = counts.orderBy("pair").toArrow()
    sent = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "docs", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = sent.value
        for batch in batches:
            links, first = batch["links"].flatten().to_numpy().astype(np.int64), batch["links"].offsets.to_numpy()
            place = np.searchsorted(pairs, batch["pairs"].flatten().to_numpy())
            sums = [pa.array(sum_by_text(links * x[place], first - first[0]).astype(np.int64)) for x in (best, docs)]
            columns = [batch[c] for c in kept] + sums + [batch["groups_sha256"]]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_best", "count_sum", "groups_sha256"])

    schema = ", ".join(f"{c} long" for c in [*kept, "n_best", "count_sum"]) + ", groups_sha256 string"
    return aligned.drop("row").mapInArrow(run, schema)
